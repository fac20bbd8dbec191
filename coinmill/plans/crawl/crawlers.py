"""The catalog and market crawlers, which convert API responses into messages.

A crawler first writes all its results to an outbox table: one row per element, with either a
``message`` or a rejection ``reason``. Messages and rejects are then written from the outbox, so
responses are parsed once, and every published message can be traced to its response.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.functions.json_text import is_object
from coinmill.operators.latest import last_per_key
from coinmill.operators.messages import (
    build_catalog_message,
    decode,
    build_market_message,
)
from coinmill.operators.responses import (
    WHOLE_RESPONSE,
    body_error_reason,
    explode_elements,
    missing_catalog_keys,
    with_parsed_elements,
)
from coinmill.plans.crawl.answers import answers
from coinmill.plans.crawl.requests import (
    REQUEST_KEY,
    Batching,
    plan_requests,
    load_recorded_crawl,
)
from coinmill.registry import job
from coinmill.runtime import run_concurrently, new_work_folder
from coinmill.schemas import CATALOG_FIELDS, LISTS_TOPIC, MARKETS_TOPIC, market_fields
from coinmill.sources.inputs import read_input
from coinmill.sources.logs import FolderLog, MessageLog
from coinmill.sources.services import Service, filter_catalog_responses
from coinmill.sources.tables import Table


@dataclass(frozen=True)
class Publisher:
    """Publishes a crawler's messages to ``log`` and stores its outbox and rejects in ``folder``."""

    spark: SparkSession
    log: MessageLog
    folder: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Publisher":
        """Create a publisher with an empty `FolderLog` in the cluster's shared folder."""
        folder = new_work_folder(spark, "crawl")
        return cls(spark, FolderLog(spark, f"{folder}/log"), folder)

    def rejects(self, topic: str) -> Table:
        """Return a topic's rejects table, with each row's ``reason`` and ``rejected`` text."""
        return Table(self.spark, f"{self.folder}/rejects/{topic}")

    def send(self, results: DataFrame, topic: str, label: str = "") -> DataFrame:
        """Publish and return the valid ``results``, and append the rest to the rejects table."""
        outbox = Table(self.spark, f"{self.folder}/outbox/{topic}").append(
            results, label
        )
        accepted = outbox.filter(F.col("reason").isNull()).drop("reason", "rejected")
        rejected = outbox.filter(F.col("reason").isNotNull()).drop("message")
        run_concurrently(
            self.spark,
            lambda: self.log.publish(accepted, topic, label),
            lambda: self.rejects(topic).append(rejected, label),
        )
        return accepted.withColumn("topic", F.lit(topic))


def catalog_element_error_reason(element: Column) -> Column:
    """Return why a catalog element is invalid, or null if it is an object with all four keys."""
    return F.when(~is_object(element), "not_object").when(
        missing_catalog_keys(element).isNotNull(), "missing_keys"
    )


def _build_crawl_results(
    elements: DataFrame, reason: Column, message: Column
) -> DataFrame:
    is_valid = F.col("reason").isNull()
    element = F.col("element")
    result_columns = {
        "message": F.when(is_valid, message),
        "rejected": F.when(~is_valid, element),
    }
    return (
        elements.withColumn("reason", reason)
        .withColumns(result_columns)
        .drop("element")
    )


def catalog_findings(catalogs: DataFrame) -> DataFrame:
    """Return the elements of each run's latest usable catalog, plus all unusable responses."""
    element = F.col("element")
    is_unusable = F.col("unusable")
    # Deduplicate usable responses per run. Unusable ones get a unique key, so all are retained.
    keyed = with_parsed_elements(catalogs).withColumn(
        "alone", F.when(is_unusable, F.col("response_id"))
    )
    metadata_columns = ["run_id", "response_id", "status", "unusable"]
    latest = last_per_key(
        keyed, ["run_id", "alone"], ["response_id"], [*metadata_columns, "elements"]
    )
    pos = F.when(is_unusable, WHOLE_RESPONSE).otherwise(F.col("pos"))
    elements = explode_elements(latest, *metadata_columns).withColumn("pos", pos)
    reason = F.when(is_unusable, body_error_reason(element)).otherwise(
        catalog_element_error_reason(element)
    )
    return _build_crawl_results(elements, reason, build_catalog_message(element)).drop(
        "status", "unusable"
    )


def fetch_market_results(
    requests: DataFrame, service: Service, legacy_atl: bool = False
) -> DataFrame:
    """Return each request's response elements, or its URL if it has no usable response."""
    joined = requests.join(answers(requests, service), list(REQUEST_KEY), "left")
    is_unanswered = F.col("response_id").isNull()
    elements = explode_elements(
        joined.withColumn("elements", F.coalesce("elements", F.array("url"))),
        *REQUEST_KEY,
        "response_id",
    ).withColumn("pos", F.when(is_unanswered, WHOLE_RESPONSE).otherwise(F.col("pos")))
    element = F.col("element")
    reason = F.when(is_unanswered, "unanswered").when(~is_object(element), "not_object")
    return _build_crawl_results(
        elements, reason, build_market_message(element, legacy_atl)
    )


def crawl_catalog(
    responses: DataFrame, publisher: Publisher, label: str = ""
) -> DataFrame:
    """Publish one message per complete entry of each run's catalog to the lists topic.

    ``responses`` come from a `Service`, from a table, or from `read_response_files`.
    """
    results = catalog_findings(filter_catalog_responses(responses, "lists"))
    return publisher.send(results, LISTS_TOPIC, label)


def crawl_markets(
    runs: DataFrame,
    service: Service,
    publisher: Publisher,
    label: str = "",
    *,
    batching: Batching = Batching(),
    legacy_atl: bool = False,
) -> DataFrame:
    """Request quotes for each run's catalog, and publish each quote to the markets topic."""
    results = fetch_market_results(
        plan_requests(runs, service, batching), service, legacy_atl
    )
    return publisher.send(results, MARKETS_TOPIC, label)


def serialize_messages(messages: DataFrame) -> DataFrame:
    """Serialize each ``message`` to the binary ``msg_value`` that a consumer would receive."""
    return messages.withColumn("msg_value", F.col("message").cast("binary"))


@job
def catalog_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each run's catalog to the lists topic, rejecting incomplete entries."""
    published = crawl_catalog(
        read_input(spark, data_dir, "api_responses"), Publisher.scratch(spark)
    )
    return decode(
        serialize_messages(published),
        CATALOG_FIELDS,
        keep=["run_id", "pos", "topic", "message"],
    )


@job
def market_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build requests from the catalog, fetch the quotes, and publish them to the markets topic."""
    published = crawl_markets(
        *load_recorded_crawl(spark, data_dir), Publisher.scratch(spark)
    )
    output_fields = market_fields("gecko_id", "current_price", "atl", "last_updated")
    return decode(
        serialize_messages(published),
        output_fields,
        keep=[*REQUEST_KEY, "pos", "topic", "message"],
    )
