"""Upserts from the message log into tables with one row per key.

A missing table is first initialized from the stored history. Each merge commits the changed rows
atomically and is idempotent: an interrupted merge leaves the table unchanged, and a rerun changes
no stored field. Each merge returns the table with an ``outcome`` for every row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.functions.catalog import comparable_entry
from coinmill.functions.metrics import snapshot_metrics
from coinmill.operators.history import (
    QUOTE_KEY,
    get_latest_entries,
    has_quote_key,
    get_latest_snapshots,
)
from coinmill.operators.increments import with_day_partition, collect_partitions, unseen
from coinmill.operators.latest import last_per_key
from coinmill.operators.messages import decode
from coinmill.registry import job
from coinmill.runtime import materialize, run_concurrently
from coinmill.schemas import (
    CATALOG_FIELDS,
    LISTS_TOPIC,
    MARKET_FIELDS,
    MARKETS_TOPIC,
    PUBLISH_ORDER,
)
from coinmill.sources.inputs import read_input
from coinmill.sources.logs import MessageLog, recorded_log
from coinmill.sources.tables import KeyedTable

COIN_KEY = ("gecko_id",)


def _init_table_if_missing(table: KeyedTable, df: DataFrame) -> None:
    if not table.exists():
        table.replace(df)


def _to_storage_rows(snapshots: DataFrame) -> DataFrame:
    return with_day_partition(snapshots.withColumns(snapshot_metrics()), "last_updated")


def merge_history(history: DataFrame, log: MessageLog, table: KeyedTable) -> DataFrame:
    """Upsert the latest message per coin and quote time, replacing the entire stored row.

    The table is partitioned by UTC day, and a merge reads and writes only the affected partitions.
    Rows and messages without a key go to the side tables 'keyless_rows' and 'keyless_messages'.
    """
    keyless_rows, keyless_messages = map(
        table.side_table, ("keyless_rows", "keyless_messages")
    )
    initial_rows = last_per_key(
        history.filter(has_quote_key()), QUOTE_KEY, ["doc_id"], MARKET_FIELDS
    )
    messages, *_ = run_concurrently(
        table.spark,
        lambda: materialize(
            decode(log.read(MARKETS_TOPIC), MARKET_FIELDS, keep=PUBLISH_ORDER)
        ),
        lambda: _init_table_if_missing(table, _to_storage_rows(initial_rows)),
        lambda: keyless_rows.append(history.filter(~has_quote_key()), label="start"),
    )
    updates = last_per_key(
        messages.filter(has_quote_key()), QUOTE_KEY, PUBLISH_ORDER, MARKET_FIELDS
    )
    existing = table.read(
        collect_partitions(_to_storage_rows(messages.filter(has_quote_key())))
    )
    existing_keys = existing.select(*QUOTE_KEY, F.lit("replaced").alias("outcome"))
    changes = updates.join(existing_keys, list(QUOTE_KEY), "left").fillna(
        {"outcome": "inserted"}
    )
    run_concurrently(
        table.spark,
        lambda: table.upsert(_to_storage_rows(changes)),
        lambda: keyless_messages.append(
            unseen(messages.filter(~has_quote_key()), keyless_messages)
        ),
    )
    return table.read_with_outcome()


def upsert_latest(history: DataFrame, log: MessageLog, table: KeyedTable) -> DataFrame:
    """Upsert the latest message per coin, unless the stored snapshot is newer."""
    _init_table_if_missing(
        table,
        get_latest_snapshots(history, *MARKET_FIELDS).withColumns(snapshot_metrics()),
    )
    messages = decode(
        log.read(MARKETS_TOPIC), MARKET_FIELDS, keep=PUBLISH_ORDER
    ).filter(has_quote_key())
    updates = last_per_key(
        messages, COIN_KEY, ["last_updated", *PUBLISH_ORDER], MARKET_FIELDS
    )
    existing = table.read().select(*COIN_KEY, F.col("last_updated").alias("stored_at"))
    outcome = F.when(F.col("stored_at").isNull(), "inserted").when(
        F.col("last_updated") >= F.col("stored_at"), "replaced"
    )
    changes = updates.join(existing, list(COIN_KEY), "left").withColumn(
        "outcome", outcome
    )
    table.upsert(
        changes.dropna(subset="outcome")
        .drop("stored_at")
        .withColumns(snapshot_metrics())
    )
    return table.read_with_outcome()


def upsert_catalog(catalog: DataFrame, log: MessageLog, table: KeyedTable) -> DataFrame:
    """Upsert the latest catalog message per coin, replacing the entire stored entry."""
    _init_table_if_missing(table, get_latest_entries(catalog, *CATALOG_FIELDS))
    messages = decode(log.read(LISTS_TOPIC), CATALOG_FIELDS, keep=PUBLISH_ORDER)
    updates = last_per_key(
        messages.dropna(subset=COIN_KEY), COIN_KEY, PUBLISH_ORDER, CATALOG_FIELDS
    )
    existing = table.read().select(*COIN_KEY, comparable_entry().alias("stored"))
    outcome = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("stored") == comparable_entry(), "unchanged")
        .otherwise("updated")
    )
    changes = updates.join(existing, list(COIN_KEY), "left").withColumn(
        "outcome", outcome
    )
    table.upsert(changes.drop("stored"))
    return table.read_with_outcome()


@job
def market_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log into the history: one row per coin and quote time, with corrections applied."""
    history = read_input(spark, data_dir, "market_history")
    log = recorded_log(spark, data_dir)
    return merge_history(
        history, log, KeyedTable.scratch(spark, "history", key=QUOTE_KEY)
    )


@job
def latest_market_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each coin's latest snapshot; late-arriving messages never overwrite newer data."""
    history = read_input(spark, data_dir, "market_history")
    log = recorded_log(spark, data_dir)
    return upsert_latest(
        history, log, KeyedTable.scratch(spark, "latest", key=COIN_KEY)
    )


@job
def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the lists topic into the stored catalog, keeping one current entry per coin."""
    catalog = read_input(spark, data_dir, "catalog_history")
    log = recorded_log(spark, data_dir)
    return upsert_catalog(
        catalog, log, KeyedTable.scratch(spark, "catalog", key=COIN_KEY)
    )
