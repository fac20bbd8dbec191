"""Price metrics per coin and UTC day.

The history is first aggregated to one row per coin and day, so the size of each window partition is
bounded by the number of calendar days.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinmill.functions.numbers import relative_change
from coinmill.functions.times import utc_day
from coinmill.operators.history import (
    coin_day_window,
    get_daily_closes,
    previous_day_value,
    quotes,
)
from coinmill.registry import job
from coinmill.sources.inputs import read_input
from coinmill.sources.tables import DailyTable


def candles(history: DataFrame) -> DataFrame:
    """Build daily OHLC candles per coin, with the last quote's market cap and volume."""
    ticks = quotes(history, "market_cap", "total_volume")
    return ticks.groupBy("gecko_id", utc_day("last_updated").alias("utc_day")).agg(
        F.min_by("current_price", "last_updated").alias("open_price"),
        F.max("current_price").alias("high_price"),
        F.min("current_price").alias("low_price"),
        F.max_by("current_price", "last_updated").alias("close_price"),
        F.count("*").alias("quotes"),
        F.max_by("market_cap", "last_updated").alias("market_cap"),
        F.max_by("total_volume", "last_updated").alias("total_volume"),
    )


def forward_fill_daily_prices(history: DataFrame) -> DataFrame:
    """Return a price for each day from a coin's first close to its last, forward-filling gaps."""
    valid_until = F.coalesce(
        F.date_sub(F.lead("utc_day").over(coin_day_window()), 1), "utc_day"
    )
    closes = get_daily_closes(history).withColumn("valid_until", valid_until)
    return closes.select(
        "gecko_id",
        F.explode(F.sequence(F.lit(0), F.datediff("valid_until", "utc_day"))).alias(
            "days_carried"
        ),
        "close_price",
        F.col("utc_day").alias("source_day"),
    ).select(
        "gecko_id",
        F.date_add("source_day", "days_carried").alias("utc_day"),
        "close_price",
        "source_day",
        "days_carried",
    )


def compute_rolling_stats(history: DataFrame) -> DataFrame:
    """Compute the daily return, moving averages and 30-day volatility for each close."""

    def rolling(aggregate: Column, days: int) -> Column:
        return aggregate.over(coin_day_window().rangeBetween(1 - days, 0))

    daily_return = relative_change("close_price", previous_day_value("close_price"))
    return (
        get_daily_closes(history)
        .withColumn("daily_return", daily_return)
        .withColumns(
            {
                "mean_7d": rolling(F.avg("close_price"), 7),
                "mean_30d": rolling(F.avg("close_price"), 30),
                "returns_30d": rolling(F.count("daily_return"), 30).cast("int"),
                "volatility_30d": rolling(F.stddev_samp("daily_return"), 30),
            }
        )
    )


def compute_max_drawdowns(history: DataFrame) -> DataFrame:
    """Compute each coin's maximum drawdown, with its peak, trough and recovery dates."""
    price = F.col("close_price")
    day = F.col("utc_day")
    tiebreaker = (-F.unix_date(day)).alias("earliness")
    peak = F.max(F.struct(price, tiebreaker, day)).over(coin_day_window())
    drawdown = F.struct(
        (1 - price / F.col("peak.close_price")).alias("depth"), tiebreaker, day, "peak"
    )
    closes = (
        get_daily_closes(history)
        .withColumn("peak", peak)
        .withColumn("worst", F.max(drawdown).over(Window.partitionBy("gecko_id")))
    )
    has_drawdown = F.col("worst.depth") > 0
    has_recovered = (
        has_drawdown
        & (day > F.col("worst.utc_day"))
        & (price >= F.col("worst.peak.close_price"))
    )
    return closes.groupBy("gecko_id").agg(
        F.count("*").cast("int").alias("closes"),
        F.max("worst.depth").alias("max_drawdown"),
        F.max(F.when(has_drawdown, F.col("worst.peak.utc_day"))).alias("peak_day"),
        F.max(F.when(has_drawdown, F.col("worst.utc_day"))).alias("trough_day"),
        F.min(F.when(has_recovered, day)).alias("recovery_day"),
    )


@job
def daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate snapshots into one OHLC candle per coin and day."""
    history = read_input(spark, data_dir, "market_history")
    return DailyTable.scratch(spark, "daily-candles").replace(candles(history))


@job
def daily_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a complete daily price series per coin, forward-filling gaps with the last close."""
    return forward_fill_daily_prices(read_input(spark, data_dir, "market_history"))


@job
def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns, moving averages and 30-day volatility for every coin."""
    return compute_rolling_stats(read_input(spark, data_dir, "market_history"))


@job
def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each coin's maximum drawdown and recovery date."""
    return compute_max_drawdowns(read_input(spark, data_dir, "market_history"))
