"""Batch loads from the message log."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.operators.increments import unseen
from coinmill.operators.messages import build_table_rows
from coinmill.registry import job
from coinmill.runtime import run_concurrently
from coinmill.schemas import LISTS_TOPIC, MARKETS_TOPIC, POSITION_COLUMNS
from coinmill.sources.logs import MessageLog, recorded_log
from coinmill.sources.stores import Store
from coinmill.sources.tables import JsonTable, Table


def load_topic(
    log: MessageLog,
    topic: str,
    target: Store,
    label: str = "",
    *,
    kind: str | None = None
) -> None:
    """Append one row per message of the whole topic, in one pass and without a shuffle.

    Nothing is filtered: a malformed message becomes an all-null row, and a rerun appends duplicates
    unless it has the same ``label``. Use `load_missing` to store each message only once.

    For a topic not named 'markets' or 'lists', ``kind`` selects which of the two schemas to use.
    """
    target.append(build_table_rows(log.read(topic), kind or topic), label)


def load_topics(
    spark: SparkSession, log: MessageLog, targets: Mapping[str, Store]
) -> None:
    """Load several topics concurrently, each into its own target.

    Pass a `KafkaLog` and one `DocumentStore` per topic to load from Kafka into a document store.
    """
    run_concurrently(
        spark, *[partial(load_topic, log, *target) for target in targets.items()]
    )


def load_missing(
    messages: DataFrame, targets: Mapping[str, Table], attempt: int
) -> None:
    """Append the ``messages`` whose log positions are not yet in their topic's table.

    Missing positions are derived from the target tables, so this resumes any partial load and
    leaves existing rows unchanged. Rows keep their position and the ``attempt`` that wrote them.
    """

    def load(topic: str, table: Table) -> None:
        new_messages = unseen(messages.filter(F.col("topic") == topic), table)
        rows = build_table_rows(new_messages, topic, keep=["topic", *POSITION_COLUMNS])
        table.append(rows.withColumn("attempt", F.lit(attempt)))

    run_concurrently(
        messages.sparkSession, *[partial(load, *target) for target in targets.items()]
    )


def _load_and_read_topic(
    spark: SparkSession, data_dir: str, topic: str, table_cls: type[Table] = Table
) -> DataFrame:
    table = table_cls.scratch(spark, topic)
    load_topic(recorded_log(spark, data_dir), topic, table)
    return table.read()


@job
def markets_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the markets topic: typed fields, days since the high and low, share of supply traded."""
    return _load_and_read_topic(spark, data_dir, MARKETS_TOPIC)


@job
def catalog_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lists topic into the coin catalog, with each coin's platforms as a map."""
    return _load_and_read_topic(spark, data_dir, LISTS_TOPIC)


@job
def document_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the markets topic to a collection of JSON documents, and read the collection back."""
    return _load_and_read_topic(spark, data_dir, MARKETS_TOPIC, JsonTable)
