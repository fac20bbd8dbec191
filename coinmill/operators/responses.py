"""Validation and parsing of landed responses with the ``api_responses`` schema."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from coinmill.functions import json_text
from coinmill.schemas import CATALOG_FIELDS, PING_ENDPOINT, service_key

# The JSON key and value in a healthy service's ping response.
PING_KEY = "gecko_says"
HEALTHY_PING = "(V3) To the Moon!"

# Sentinel `pos` for a row that refers to a whole response rather than one of its elements.
WHOLE_RESPONSE = -1

CATALOG_KEYS = [service_key(name) for name in CATALOG_FIELDS]

_ROW_GROUP_BYTES = 128 << 20


def _parse_ping() -> Column:
    return json_text.parse_object(F.col("body"), {PING_KEY: StringType()})


def is_healthy_ping() -> Column:
    """Check whether a response is a ping that reports a healthy service; never null."""
    is_successful_ping = (F.col("endpoint") == PING_ENDPOINT) & F.col(
        "status"
    ).eqNullSafe(200)
    return is_successful_ping & _parse_ping()[PING_KEY].eqNullSafe(HEALTHY_PING)


def has_expected_shape() -> Column:
    """Check that the body is a JSON object for a ping and a JSON array otherwise; never null."""
    is_ping = F.col("endpoint") == PING_ENDPOINT
    return F.when(is_ping, _parse_ping().isNotNull()).otherwise(
        json_text.is_array(F.col("body"))
    )


def transport_error_reason() -> Column:
    """Return 'timeout' for a null status, 'http_error' for a non-200 status, and null otherwise."""
    return F.when(F.col("status").isNull(), "timeout").when(
        F.col("status") != 200, "http_error"
    )


def body_error_reason(body: Column) -> Column:
    """Return the error reason for a response that is already known to be unusable."""
    parse_error = F.when(json_text.is_json(body), "not_array").otherwise("not_json")
    return F.coalesce(transport_error_reason(), parse_error)


def element_id(element: Column) -> Column:
    """Extract an element's coin id; null unless the element is an object with an id."""
    return json_text.get_text_field(element, "id")


def missing_catalog_keys(element: Column) -> Column:
    """Return an object's missing catalog keys, comma-separated, or null if none are missing."""
    missing_keys = F.array_join(json_text.missing_keys(element, CATALOG_KEYS), ",")
    return json_text.let(missing_keys, lambda keys: F.when(keys != "", keys))


def _repartition_if_small(responses: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is smaller than one row group per core.

    Parsing a body is far more expensive than shuffling it.
    """
    num_cores = responses.sparkSession.sparkContext.defaultParallelism
    size_bytes = responses._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        responses.repartition(num_cores)
        if size_bytes < num_cores * _ROW_GROUP_BYTES
        else responses
    )


def usable(responses: DataFrame) -> DataFrame:
    """Filter to HTTP 200 responses with a JSON array body, replacing the body with ``elements``."""
    successful = _repartition_if_small(responses.filter(F.col("status") == 200))
    # Exploding a zero- or one-element array drops parse failures without parsing twice.
    parsed = F.explode(
        F.array_compact(F.array(json_text.array_elements(F.col("body"))))
    )
    return successful.withColumn("elements", parsed).drop("body")


def with_parsed_elements(responses: DataFrame) -> DataFrame:
    """Parse each body once and replace it with ``elements``, keeping all responses.

    An ``unusable`` response gets its raw body as its only element, so an explode does not drop it.
    """
    elements = F.when(F.col("status") == 200, json_text.array_elements(F.col("body")))
    # The generator stops the filter Spark infers for a later explode being pushed into the parse.
    parsed = F.explode(F.array(elements))
    output_columns = {
        "unusable": F.isnull("parsed"),
        "elements": F.coalesce("parsed", F.array("body")),
    }
    parsed_responses = _repartition_if_small(responses).withColumn("parsed", parsed)
    return parsed_responses.withColumns(output_columns).drop("parsed", "body")


def get_latest_usable_responses(
    responses: DataFrame,
    key: Sequence[str],
    keep: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return the ``response_id`` and ``elements`` of the latest usable response for each key.

    ``keep`` projects each element down to the required data before the aggregation shuffle.
    """
    candidates = usable(responses)
    if keep:
        candidates = candidates.withColumn("elements", F.transform("elements", keep))
    return candidates.groupBy(*key).agg(
        F.max("response_id").alias("response_id"),
        F.max_by("elements", "response_id").alias("elements"),
    )


def explode_elements(responses: DataFrame, *keep: str) -> DataFrame:
    """Explode to one row per ``element``, with its 0-based ``pos`` and the ``keep`` columns."""
    return responses.select(*keep, F.posexplode("elements").alias("pos", "element"))
