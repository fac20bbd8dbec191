"""Jobs that return the output of each crawl stage, for tracing a response through the pipeline.

These jobs do not publish or persist anything.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.operators.messages import flatten
from coinmill.operators.responses import explode_elements, usable
from coinmill.plans.crawl.crawlers import (
    serialize_messages,
    catalog_findings,
    fetch_market_results,
)
from coinmill.plans.crawl.requests import (
    REQUEST_KEY,
    assign_batches,
    group_ids_by_batch,
    plan_requests,
    load_recorded_catalog_ids,
    load_recorded_crawl,
)
from coinmill.registry import job
from coinmill.schemas import (
    CATALOG_ENDPOINT,
    CATALOG_FIELDS,
    LISTS_TOPIC,
    MARKET_FIELDS,
    MARKETS_TOPIC,
)
from coinmill.sources.inputs import read_input


def _build_topic_messages(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    runs, service = load_recorded_crawl(spark, data_dir)
    if topic == LISTS_TOPIC:
        results = catalog_findings(service.catalogs(runs, "lists"))
    else:
        results = fetch_market_results(plan_requests(runs, service), service)
    return results.filter(F.col("reason").isNull()).withColumn("topic", F.lit(topic))


@job
def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalog responses of both crawlers, including their full bodies."""
    responses = read_input(spark, data_dir, "api_responses")
    return responses.filter(F.col("endpoint") == CATALOG_ENDPOINT).drop(
        "endpoint", "request_no"
    )


@job
def response_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode every usable response into one row per element, as JSON text."""
    responses = usable(read_input(spark, data_dir, "api_responses"))
    return explode_elements(responses, "response_id", "endpoint")


@job
def id_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ids and their positions from each run's catalog, keeping duplicates."""
    return assign_batches(load_recorded_catalog_ids(spark, data_dir)).drop("batch_no")


@job
def batch_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each run's catalog ids to batches of 50."""
    return assign_batches(load_recorded_catalog_ids(spark, data_dir))


@job
def batch_id_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the comma-separated id list of each batch, in catalog order."""
    return group_ids_by_batch(
        assign_batches(load_recorded_catalog_ids(spark, data_dir))
    )


@job
def request_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the request URL of each batch."""
    return plan_requests(*load_recorded_crawl(spark, data_dir)).select(
        *REQUEST_KEY, "url"
    )


@job
def catalog_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the four catalog fields of every complete entry."""
    messages = serialize_messages(_build_topic_messages(spark, data_dir, LISTS_TOPIC))
    return flatten(messages, CATALOG_FIELDS, keep=["run_id", "pos"])


@job
def market_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 22 market fields of every received quote, dropping all other response keys."""
    messages = serialize_messages(_build_topic_messages(spark, data_dir, MARKETS_TOPIC))
    return flatten(messages, MARKET_FIELDS, keep=[*REQUEST_KEY, "pos"])


@job
def message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every record of both crawlers as a JSON message, including null fields."""
    lists, markets = (
        _build_topic_messages(spark, data_dir, topic).select(
            "topic", "response_id", "pos", "message"
        )
        for topic in (LISTS_TOPIC, MARKETS_TOPIC)
    )
    return lists.union(markets)
