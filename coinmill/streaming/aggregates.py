"""Per-coin aggregates, updated incrementally as messages arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.functions.metrics import days_since_high, turnover_pct
from coinmill.functions.numbers import is_non_negative
from coinmill.functions.times import add_hours, hour_start
from coinmill.operators.history import QUOTE_KEY, has_quote_key, has_valid_price
from coinmill.operators.latest import last_per_key
from coinmill.operators.messages import decode
from coinmill.registry import job
from coinmill.schemas import (
    MARKETS_TOPIC,
    POSITION_COLUMNS,
    PRICE_FIELDS,
    PUBLISH_ORDER,
    TURNOVER_FIELDS,
    market_fields,
)
from coinmill.sources.logs import MessageLog, recorded_log
from coinmill.sources.tables import KeyedTable
from coinmill.streaming.batches import upsert_aggregates, append_unseen_rows, run_stream

LATEST_KEY = ("gecko_id",)
CANDLE_KEY = ("gecko_id", "hour_start")
PERIOD_KEY = ("gecko_id", "period_start")

PERIOD_HOURS = 24
PERIOD_STEP_HOURS = 6

_QUOTE_ORDER = ("last_updated", *PUBLISH_ORDER)


def track_latest_quotes(
    log: MessageLog, target: KeyedTable, every: str | None = None
) -> None:
    """Upsert each coin's latest quote with a valid price into ``target``, keyed by `LATEST_KEY`.

    Duplicates cannot change a maximum, so Spark's state store, with one row per coin, is enough.
    """
    fields = TURNOVER_FIELDS | market_fields("market_cap", "ath_date")
    metrics = {
        "days_from_ath": days_since_high(),
        "circulating_movement": turnover_pct(),
    }
    quotes = decode(log.stream(MARKETS_TOPIC), fields, PUBLISH_ORDER).filter(
        has_valid_price()
    )
    output_cols = [
        *POSITION_COLUMNS,
        "last_updated",
        "current_price",
        "market_cap",
        *metrics,
    ]
    latest_quotes = last_per_key(
        quotes.withColumns(metrics), LATEST_KEY, _QUOTE_ORDER, output_cols
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        # Omit the label: the write commits Spark's state, so it must not be skipped on replay.
        target.upsert(batch_df)

    run_stream(latest_quotes, target, process_batch, every, mode="update")


def track_hourly_candles(
    log: MessageLog, target: KeyedTable, every: str | None = None
) -> None:
    """Maintain one OHLC candle per `CANDLE_KEY` in ``target``; read it with `read_candles`."""
    quote = F.struct(*_QUOTE_ORDER, "current_price")
    price = F.col("current_price")
    aggregates = {
        "first": (F.min, quote),
        "high_price": (F.max, price),
        "low_price": (F.min, price),
        "last": (F.max, quote),
        "messages": (F.sum, F.lit(1)),
    }
    journal = target.side_table("journal")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        quotes = decode(batch_df, PRICE_FIELDS, PUBLISH_ORDER).filter(has_valid_price())
        new_quotes = append_unseen_rows(quotes, "last_updated", journal, label)
        hourly_df = new_quotes.withColumn("hour_start", hour_start("last_updated"))
        upsert_aggregates(target, hourly_df, aggregates, label)

    run_stream(log.stream(MARKETS_TOPIC), target, process_batch, every)


def read_candles(table: KeyedTable) -> DataFrame:
    """Read the candles written by `track_hourly_candles`, extracting open and close prices."""
    return table.read().select(
        *CANDLE_KEY,
        F.col("first.current_price").alias("open_price"),
        "high_price",
        "low_price",
        F.col("last.current_price").alias("close_price"),
        "messages",
    )


def track_turnover(
    log: MessageLog, target: KeyedTable, every: str | None = None
) -> None:
    """Maintain supply turnover per `PERIOD_KEY` in ``target``; read it with `read_turnover`."""
    movement = F.col("movement")
    aggregates = {
        "messages": (F.sum, F.lit(1)),
        "total_movement": (F.sum, movement),
        "max_movement": (F.max, movement),
    }
    window = F.window(
        "last_updated", f"{PERIOD_HOURS} hours", f"{PERIOD_STEP_HOURS} hours"
    )
    journal = target.side_table("journal")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        quotes = decode(batch_df, TURNOVER_FIELDS, POSITION_COLUMNS).filter(
            has_quote_key()
        )
        turnover_df = quotes.select(
            *POSITION_COLUMNS, *QUOTE_KEY, turnover_pct().alias("movement")
        )
        new_df = append_unseen_rows(
            turnover_df.filter(is_non_negative(movement)),
            "last_updated",
            journal,
            label,
        )
        upsert_aggregates(
            target,
            new_df.withColumn("period_start", window["start"]),
            aggregates,
            label,
        )

    run_stream(log.stream(MARKETS_TOPIC), target, process_batch, every)


def read_turnover(table: KeyedTable) -> DataFrame:
    """Read the sliding windows written by `track_turnover`, with their mean turnover."""
    return table.read().select(
        *PERIOD_KEY,
        add_hours("period_start", PERIOD_HOURS).alias("period_end"),
        "messages",
        (F.col("total_movement") / F.col("messages")).alias("mean_movement"),
        "max_movement",
    )


@job
def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live table of each coin's latest valid price."""
    target = KeyedTable.scratch(spark, "latest-quotes", key=LATEST_KEY)
    track_latest_quotes(recorded_log(spark, data_dir), target)
    return target.read()


@job
def stream_hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly open, high, low and close prices per coin from the markets topic."""
    target = KeyedTable.scratch(spark, "hourly-candles", key=CANDLE_KEY)
    track_hourly_candles(recorded_log(spark, data_dir), target)
    return read_candles(target)


@job
def stream_sliding_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each coin's supply turnover over 24-hour windows that slide every six hours."""
    target = KeyedTable.scratch(spark, "sliding-turnover", key=PERIOD_KEY)
    track_turnover(recorded_log(spark, data_dir), target)
    return read_turnover(target)
