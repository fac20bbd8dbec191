"""Sessionize each coin's quote stream by inactivity gap.

Spark's ``session_window`` shuffles all of a coin's messages to one task and, without a watermark,
rewrites every session in each batch. This stream instead stores one interval per coin and six-hour
slot, so a late quote updates one row regardless of session length. Intervals are merged on read.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinmill.functions.times import add_hours, period_start
from coinmill.operators.history import QUOTE_KEY, has_quote_key
from coinmill.operators.messages import decode
from coinmill.registry import job
from coinmill.schemas import MARKETS_TOPIC, POSITION_COLUMNS, market_fields
from coinmill.sources.logs import MessageLog, recorded_log
from coinmill.sources.tables import KeyedTable
from coinmill.streaming.batches import upsert_aggregates, append_unseen_rows, run_stream

SESSION_KEY = ("gecko_id", "slot_start")
SESSION_GAP_HOURS = 6


def unite(intervals: DataFrame) -> DataFrame:
    """Merge each coin's intervals that overlap or are at most `SESSION_GAP_HOURS` apart."""
    coin_window = Window.partitionBy("gecko_id").orderBy("session_start")
    prev_max_end = F.max("session_end").over(
        coin_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("session_start") > add_hours(prev_max_end, SESSION_GAP_HOURS)
    return (
        intervals.withColumn("after_pause", is_new_session)
        .withColumn("session_no", F.count_if("after_pause").over(coin_window))
        .groupBy("gecko_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("messages").alias("messages"),
        )
        .drop("session_no")
    )


def track_sessions(
    log: MessageLog, target: KeyedTable, every: str | None = None
) -> None:
    """Upsert one interval per `SESSION_KEY` into ``target``; query it with `read_sessions`."""
    aggregates = {
        "session_start": (F.min, F.col("last_updated")),
        "session_end": (F.max, F.col("last_updated")),
        "messages": (F.sum, F.lit(1)),
    }
    # A slot is no longer than the session gap, so it cannot span two sessions.
    slot_start = period_start("last_updated", SESSION_GAP_HOURS)
    journal = target.side_table("journal")

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        quotes = decode(batch_df, market_fields(*QUOTE_KEY), POSITION_COLUMNS).filter(
            has_quote_key()
        )
        new_quotes = append_unseen_rows(quotes, "last_updated", journal, batch_label)
        upsert_aggregates(
            target,
            new_quotes.withColumn("slot_start", slot_start),
            aggregates,
            batch_label,
        )

    run_stream(log.stream(MARKETS_TOPIC), target, process_batch, every)


def read_sessions(table: KeyedTable) -> DataFrame:
    """Read the intervals written by `track_sessions` and merge them into sessions."""
    return unite(table.read())


@job
def stream_quote_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each coin's quotes, starting a new session after a gap of more than six hours."""
    target = KeyedTable.scratch(spark, "quote-sessions", key=SESSION_KEY)
    track_sessions(recorded_log(spark, data_dir), target)
    return read_sessions(target)
