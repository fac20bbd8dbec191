"""Publish records from incoming responses, buffering each run until its ping succeeds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.functions.json_text import is_object
from coinmill.operators.increments import collect_partitions
from coinmill.operators.joins import Lookup
from coinmill.operators.messages import build_catalog_message, build_market_message
from coinmill.operators.responses import element_id, explode_elements, usable
from coinmill.plans.crawl.crawlers import catalog_element_error_reason
from coinmill.plans.crawl.gate import healthy_run_ids
from coinmill.registry import job
from coinmill.runtime import materialize, run_concurrently, new_work_folder
from coinmill.schemas import (
    CATALOG_ENDPOINT,
    LISTS_TOPIC,
    MARKETS_ENDPOINT,
    MARKETS_TOPIC,
    TOPICS,
)
from coinmill.sources.inputs import input_path, stream_files
from coinmill.sources.logs import FolderLog, MessageLog
from coinmill.sources.tables import PARTITION_COLUMN, Table
from coinmill.streaming.batches import run_stream

# Number of hash partitions for per-run state. A batch reads only the partitions of its own runs.
RUN_BUCKETS = 32


def _with_run_partition(df: DataFrame) -> DataFrame:
    return df.withColumn(PARTITION_COLUMN, F.pmod(F.hash("run_id"), RUN_BUCKETS))


def _filter_publishable(responses: DataFrame) -> DataFrame:
    """Return the successful responses that map to a destination ``topic``."""
    endpoint = F.col("endpoint")
    topic = F.when(endpoint == MARKETS_ENDPOINT, MARKETS_TOPIC).when(
        (endpoint == CATALOG_ENDPOINT) & (F.col("crawler") == "lists"), LISTS_TOPIC
    )
    publishable_df = responses.filter((F.col("status") == 200) & topic.isNotNull())
    return publishable_df.select(
        "run_id", "response_id", topic.alias("topic"), "status", "body"
    )


def _extract_records(responses: DataFrame) -> DataFrame:
    element = F.col("element")
    is_listing = F.col("topic") == LISTS_TOPIC
    is_valid_entry = catalog_element_error_reason(element).isNull()
    is_valid = F.when(is_listing, is_valid_entry).otherwise(is_object(element))
    message = F.when(is_listing, build_catalog_message(element)).otherwise(
        build_market_message(element)
    )
    elements = explode_elements(
        usable(responses), "response_id", "run_id", "topic"
    ).filter(is_valid)
    return elements.select(
        "response_id",
        "pos",
        "run_id",
        "topic",
        element_id(element).alias("gecko_id"),
        message.alias("message"),
    )


def publish_responses(
    responses: DataFrame, log: MessageLog, outbox: Table, every: str | None = None
) -> None:
    """Publish the records from a stream of API responses, and store each in ``outbox``.

    Responses that arrive before their run's successful ping are buffered in a table, and released
    by the batch that contains the ping.
    """
    healthy_runs_table = outbox.side_table("admitted_runs", key=["run_id"])
    buffer_table = outbox.side_table("waiting", key=["response_id"])

    def process_batch(batch_df: DataFrame, label: str) -> None:
        healthy_runs = materialize(_with_run_partition(healthy_run_ids(batch_df)))
        healthy_runs_table.upsert(healthy_runs, label=label)
        healthy_run_lookup = Lookup(
            healthy_runs_table.read(collect_partitions(_with_run_partition(batch_df))),
            ["run_id"],
        )
        ready_df, pending_df = (
            healthy_run_lookup.join_to(
                _filter_publishable(batch_df), ["response_id"], how
            )
            for how in ("left_semi", "left_anti")
        )
        buffered_df = (
            buffer_table.read(collect_partitions(healthy_runs))
            if buffer_table.exists()
            else pending_df.limit(0)
        )
        released_df = healthy_run_lookup.join_to(
            buffered_df, ["response_id"], "left_semi"
        )
        # Released responses must be committed to the outbox before being deleted from the buffer.
        records = outbox.append(
            _extract_records(ready_df.unionByName(released_df)), label
        )
        buffer_table.upsert(
            _with_run_partition(pending_df), _with_run_partition(released_df), label
        )

        def publish(topic: str) -> None:
            log.publish(records.filter(F.col("topic") == topic), topic, label)

        run_concurrently(outbox.spark, *[partial(publish, topic) for topic in TOPICS])

    run_stream(responses, outbox, process_batch, every)


@job
def stream_response_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish records as responses arrive, buffering a run's responses until its ping succeeds."""
    responses = stream_files(
        spark, input_path(data_dir, "api_responses"), "api_responses"
    )
    outbox = Table.scratch(spark, "outbox")
    publish_responses(
        responses, FolderLog(spark, new_work_folder(spark, "log")), outbox
    )
    return outbox.read()
