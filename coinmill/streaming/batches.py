"""Helpers for idempotent micro-batch processing."""

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinmill.operators.increments import (
    offset_bands,
    with_day_partition,
    filter_new_rows,
    collect_partitions,
)
from coinmill.operators.series import Aggregates
from coinmill.schemas import POSITION_COLUMNS
from coinmill.sources.tables import KeyedTable, Table

# Takes a micro-batch and the idempotency label for its writes.
BatchHandler = Callable[[DataFrame, str], object]

_QUERY_ID = "sql.streaming.queryId"


def run_stream(
    stream_df: DataFrame,
    target: Table,
    handler: BatchHandler,
    every: str | None,
    mode: str = "append",
) -> None:
    """Pass each micro-batch to ``handler``, resuming from the checkpoint in the target's directory.

    After a failure, Spark replays the unfinished batch. It gets the same label, so writes that were
    already committed are skipped and only the remaining ones run.
    """
    spark = target.spark

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(
            batch_df, f"{spark.sparkContext.getLocalProperty(_QUERY_ID)}.{batch_id}"
        )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{target.path}/_checkpoint")
        .trigger(**trigger)
        .foreachBatch(on_batch)
        .start()
    )
    try:
        # Poll in Python instead of blocking in the JVM so an interrupt can stop the query cleanly.
        while every and query.isActive:
            time.sleep(1)
        query.awaitTermination()
    finally:
        query.stop()
    if not target.exists():
        handler(spark.createDataFrame([], stream_df.schema), "empty")


def append_unseen_rows(
    df: DataFrame,
    time_col: str,
    journal: Table,
    label: str,
    position: Sequence[str] = POSITION_COLUMNS,
) -> DataFrame:
    """Deduplicate against the journal by ``position``, then append and return the new rows.

    The journal is partitioned by the day of ``time_col``, and only the batch's days are read.
    """
    new_df = filter_new_rows(
        with_day_partition(df, time_col), journal, position, offset_bands()
    )
    return journal.append(new_df, label)


def upsert_aggregates(
    target: KeyedTable, df: DataFrame, aggregates: Aggregates, label: str
) -> None:
    """Merge new rows into the aggregates in ``target``, whose last key column is a timestamp."""
    time_col = target.key[-1]
    updates = df.groupBy(*target.key).agg(
        *[
            aggregate(value).alias(name)
            for name, (aggregate, value) in aggregates.items()
        ]
    )
    if target.exists():
        existing_df = target.read(collect_partitions(with_day_partition(df, time_col)))
        combined_df = existing_df.join(updates, target.key, "left_semi").unionByName(
            updates
        )
        updates = combined_df.groupBy(*target.key).agg(
            *[
                aggregate(F.col(name)).alias(name)
                for name, (aggregate, _) in aggregates.items()
            ]
        )
    target.upsert(with_day_partition(updates, time_col), label=label)
