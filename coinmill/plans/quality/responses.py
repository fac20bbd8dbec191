"""Data quality checks for API responses: failed calls, invalid elements and schema drift."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.functions.json_text import is_object, typed_keys
from coinmill.functions.times import hour_start
from coinmill.operators.responses import (
    CATALOG_KEYS,
    WHOLE_RESPONSE,
    body_error_reason,
    explode_elements,
    has_expected_shape,
    missing_catalog_keys,
    usable,
    with_parsed_elements,
)
from coinmill.registry import job
from coinmill.schemas import (
    CATALOG_ENDPOINT,
    MARKET_FIELDS,
    MARKETS_ENDPOINT,
    service_key,
)
from coinmill.sources.inputs import read_input
from coinmill.sources.tables import Table

TOO_MANY_REQUESTS = 429
CALL_CLASSES = ("usable", "timeouts", "throttled", "http_errors", "bad_bodies")


def _filter_data_responses(responses: DataFrame) -> DataFrame:
    return responses.filter(F.col("endpoint").isin(CATALOG_ENDPOINT, MARKETS_ENDPOINT))


def _is_catalog() -> Column:
    return F.col("endpoint") == CATALOG_ENDPOINT


def find_rejects(responses: DataFrame) -> DataFrame:
    """Return one row per invalid response (``pos`` -1) or element, with its text in ``rejected``."""
    parsed = with_parsed_elements(_filter_data_responses(responses))
    element = F.col("element")
    is_unusable = F.col("unusable")
    is_catalog_entry = ~is_unusable & _is_catalog() & is_object(element)
    reason = (
        F.when(is_unusable, body_error_reason(element))
        .when(~is_object(element), "not_object")
        .when(F.col("missing_keys").isNotNull(), "missing_keys")
    )
    return (
        explode_elements(
            parsed, "response_id", "run_id", "endpoint", "status", "unusable"
        )
        .withColumn(
            "missing_keys", F.when(is_catalog_entry, missing_catalog_keys(element))
        )
        .select(
            "response_id",
            F.when(is_unusable, WHOLE_RESPONSE).otherwise(F.col("pos")).alias("pos"),
            "run_id",
            "endpoint",
            reason.alias("reason"),
            "missing_keys",
            element.alias("rejected"),
        )
        .filter(F.col("reason").isNotNull())
    )


def profile_response_keys(responses: DataFrame) -> DataFrame:
    """Return counts and first/last seen times per endpoint, key and JSON type; flag known keys."""
    elements = explode_elements(
        usable(_filter_data_responses(responses)), "endpoint", "fetched_at"
    )
    element = F.col("element")
    key = F.col("field_name")
    market_keys = [service_key(name) for name in MARKET_FIELDS]
    is_known = F.when(_is_catalog(), key.isin(CATALOG_KEYS)).otherwise(
        key.isin(market_keys)
    )
    return (
        elements.filter(is_object(element))
        .select("endpoint", "fetched_at", F.inline(typed_keys(element)))
        .groupBy("endpoint", "field_name", "json_type")
        .agg(
            F.count("*").alias("elements"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn("is_known", is_known)
    )


def count_calls_per_hour(responses: DataFrame) -> DataFrame:
    """Count total calls, distinct runs and calls by outcome per endpoint and UTC hour."""
    status = F.col("status")
    call_class = (
        F.when(status.isNull(), "timeouts")
        .when(status == TOO_MANY_REQUESTS, "throttled")
        .when(status != 200, "http_errors")
        .when(has_expected_shape(), "usable")
        .otherwise("bad_bodies")
    )
    calls = responses.withColumns(
        {"hour_start": hour_start("fetched_at"), "class": call_class}
    )
    return calls.groupBy("endpoint", "hour_start").agg(
        F.count("*").alias("calls"),
        F.count_distinct("run_id").alias("runs"),
        *[F.count_if(F.col("class") == name).alias(name) for name in CALL_CLASSES],
    )


@job
def response_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw responses and elements with their rejection reason."""
    rejects = find_rejects(read_input(spark, data_dir, "api_responses"))
    return Table.scratch(spark, "response-quarantine").replace(rejects).drop("rejected")


@job
def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and JSON types the API returns, and which keys the crawlers drop."""
    return profile_response_keys(read_input(spark, data_dir, "api_responses"))


@job
def api_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, throttled, failed and malformed responses per endpoint and hour."""
    return count_calls_per_hour(read_input(spark, data_dir, "api_responses"))
