"""Exactly-once streaming ingestion of messages and snapshots.

Rows are deduplicated against the target table itself, so a message redelivered weeks later, a
replayed batch or even a lost checkpoint cannot introduce duplicates.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.functions.metrics import snapshot_metrics, turnover_pct
from coinmill.functions.times import MICROS_PER_SECOND, micros_between
from coinmill.operators.history import get_latest_entries, has_quote_key
from coinmill.operators.increments import (
    day_bands,
    offset_bands,
    with_day_partition,
    filter_new_rows,
    unseen,
)
from coinmill.operators.joins import Lookup
from coinmill.operators.messages import decode, build_table_rows
from coinmill.registry import job
from coinmill.runtime import materialize, run_concurrently
from coinmill.schemas import (
    LISTS_TOPIC,
    MARKET_FIELDS,
    MARKETS_TOPIC,
    POSITION_COLUMNS,
    TOPICS,
    TURNOVER_FIELDS,
)
from coinmill.sources.inputs import read_input
from coinmill.sources.logs import MessageLog, recorded_log
from coinmill.sources.tables import PARTITION_COLUMN, Table
from coinmill.streaming.batches import run_stream

LATE_SECONDS = 3600
AHEAD_SECONDS = 300


def ingest_topic(
    log: MessageLog, topic: str, target: Table, every: str | None = None
) -> None:
    """Append the topic's new messages to ``target`` in batch-load format, with log positions."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        new_messages = unseen(with_day_partition(batch_df, "msg_time"), target)
        target.append(
            build_table_rows(
                new_messages, topic, keep=[*POSITION_COLUMNS, PARTITION_COLUMN]
            ),
            label,
        )

    run_stream(log.stream(topic), target, process_batch, every)


def ingest_distinct_snapshots(
    log: MessageLog, target: Table, every: str | None = None
) -> None:
    """Append distinct snapshots that have a quote key, ignoring formatting and log position."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        snapshots = with_day_partition(
            decode(batch_df, MARKET_FIELDS).filter(has_quote_key()), "last_updated"
        )
        new_snapshots = filter_new_rows(
            snapshots, target, list(MARKET_FIELDS), day_bands("last_updated")
        )
        target.append(new_snapshots.withColumns(snapshot_metrics()), label)

    run_stream(log.stream(MARKETS_TOPIC), target, process_batch, every)


def timeliness_columns() -> dict[str, Column]:
    """Return columns for the lag from quote time to publish time, and the resulting ``route``."""
    lag = micros_between("last_updated", "msg_time") / MICROS_PER_SECOND
    route = (
        F.when(lag.isNull(), "undated")
        .when(lag > LATE_SECONDS, "late")
        .when(lag < -AHEAD_SECONDS, "ahead")
        .otherwise("on_time")
    )
    return {"lag_seconds": lag, "route": route}


def route_by_timeliness(
    log: MessageLog, live: Table, quarantine: Table, every: str | None = None
) -> None:
    """Append on-time market messages to ``live``, and all others to ``quarantine``."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        df = build_table_rows(
            batch_df, MARKETS_TOPIC, keep=[*POSITION_COLUMNS, "msg_time"]
        )
        routed_df = materialize(
            with_day_partition(df.withColumns(timeliness_columns()), "msg_time")
        )

        def append(table: Table, condition: Column) -> None:
            new_df = filter_new_rows(
                routed_df.filter(condition), table, POSITION_COLUMNS, offset_bands()
            )
            table.append(new_df, label)

        on_time = F.col("route") == "on_time"
        run_concurrently(
            live.spark,
            partial(append, live, on_time),
            partial(append, quarantine, ~on_time),
        )

    run_stream(log.stream(MARKETS_TOPIC), live, process_batch, every)


def enrich_from_catalog(
    log: MessageLog, catalog: DataFrame, target: Table, every: str | None = None
) -> None:
    """Append market messages enriched with the catalog's name and platforms as of stream start."""
    latest_entries = get_latest_entries(catalog, "name", "platforms")
    catalog_lookup = Lookup(
        latest_entries.withColumn("in_catalog", F.lit(True)), ["gecko_id"]
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        new_messages = unseen(with_day_partition(batch_df, "msg_time"), target)
        quotes = decode(
            new_messages, TURNOVER_FIELDS, [*POSITION_COLUMNS, PARTITION_COLUMN]
        ).dropna(subset="gecko_id")
        enriched_df = catalog_lookup.join_to(
            quotes, spread_by=POSITION_COLUMNS, how="left"
        ).select(
            *POSITION_COLUMNS,
            "gecko_id",
            "last_updated",
            "current_price",
            turnover_pct().alias("circulating_movement"),
            F.isnotnull("in_catalog").alias("in_catalog"),
            F.col("name").alias("catalog_name"),
            "platforms",
            PARTITION_COLUMN,
        )
        target.append(enriched_df, label)

    run_stream(log.stream(MARKETS_TOPIC), target, process_batch, every)


def _ingest_and_read_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    target = Table.scratch(spark, topic)
    ingest_topic(recorded_log(spark, data_dir), topic, target)
    return target.read()


@job
def markets_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new market messages into the markets table, checkpointing for the next run."""
    return _ingest_and_read_topic(spark, data_dir, MARKETS_TOPIC)


@job
def catalog_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new catalog messages into the lists table, checkpointing for the next run."""
    return _ingest_and_read_topic(spark, data_dir, LISTS_TOPIC)


@job
def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both topics concurrently, and report the stored offset range per partition."""

    def ingest_and_summarize(topic: str) -> DataFrame:
        ingested_df = _ingest_and_read_topic(spark, data_dir, topic).withColumn(
            "topic", F.lit(topic)
        )
        return ingested_df.groupBy("topic", "msg_partition").agg(
            F.count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )

    markets, lists = run_concurrently(
        spark, *[partial(ingest_and_summarize, topic) for topic in TOPICS]
    )
    return markets.union(lists)


@job
def stream_dedup_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate snapshots across crawls, storing each distinct snapshot once."""
    target = Table.scratch(spark, "snapshots")
    ingest_distinct_snapshots(recorded_log(spark, data_dir), target)
    return target.read()


@job
def stream_late_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route market messages by timeliness, quarantining late, future-dated and undated ones."""
    live = Table.scratch(spark, "live-quotes")
    quarantine = Table.scratch(spark, "untimely-quotes")
    route_by_timeliness(recorded_log(spark, data_dir), live, quarantine)
    routed_df = live.read().union(quarantine.read())
    return routed_df.select(
        *POSITION_COLUMNS, "gecko_id", "last_updated", "lag_seconds", "route"
    )


@job
def stream_catalog_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the catalog's name and platforms to incoming market messages, and flag unknown coins."""
    target = Table.scratch(spark, "enriched-quotes")
    catalog = read_input(spark, data_dir, "catalog_history")
    enrich_from_catalog(recorded_log(spark, data_dir), catalog, target)
    return target.read()
