"""Coin rankings by market cap, price change and turnover."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.functions.metrics import has_valid_turnover, turnover_pct
from coinmill.functions.numbers import is_positive, relative_change
from coinmill.functions.times import week_start
from coinmill.operators.history import get_daily_closes, previous_day_value
from coinmill.operators.joins import Lookup
from coinmill.operators.ranking import top_n_per_group, with_row_numbers, with_ranks
from coinmill.registry import job
from coinmill.sources.inputs import read_input


def rank_by_market_cap(history: DataFrame) -> DataFrame:
    """Compute each coin's daily market cap rank, market share and day-over-day rank change."""
    closes = get_daily_closes(history, "market_cap", "market_cap_rank").drop(
        "close_price"
    )
    order_by = [F.desc("market_cap"), "gecko_id"]
    numbered = with_row_numbers(
        closes.filter(is_positive("market_cap")), ["utc_day"], order_by
    )
    ranked = with_ranks(numbered, tie=["utc_day", "market_cap"])
    totals = Lookup(
        numbered.groupBy("utc_day").agg(F.sum("market_cap").alias("total")), ["utc_day"]
    )
    return totals.join_to(ranked, spread_by=["gecko_id"]).select(
        "utc_day",
        "gecko_id",
        "market_cap",
        F.col("rank").alias("cap_rank"),
        (F.col("market_cap") / F.col("total")).alias("market_share"),
        (previous_day_value("rank") - F.col("rank")).alias("places_gained"),
        F.col("market_cap_rank").alias("reported_rank"),
    )


def top_movers(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` gainers and ``top_n`` losers by close-to-close return."""
    change = F.col("daily_return")
    movers = (
        get_daily_closes(history)
        .withColumn("previous_price", previous_day_value("close_price"))
        .withColumn("daily_return", relative_change("close_price", "previous_price"))
        .filter(change != 0)
        .withColumn("side", F.when(change > 0, "gainer").otherwise("loser"))
    )
    ranked = top_n_per_group(
        movers, ["utc_day", "side"], [F.abs(change).desc(), "gecko_id"], top_n
    )
    price_columns = ("previous_price", "close_price", "daily_return")
    return ranked.select("utc_day", "side", "place", "gecko_id", *price_columns)


def weekly_turnover_leaders(history: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each week's ``top_n`` coins by median turnover."""
    closes = get_daily_closes(history, "total_volume", "circulating_supply")
    valid_closes = closes.withColumnRenamed("close_price", "current_price").filter(
        has_valid_turnover()
    )
    # An exact median is cheap here because each group has at most seven closes.
    weekly_stats = valid_closes.groupBy(
        week_start("utc_day").alias("week_start"), "gecko_id"
    ).agg(
        F.count("*").cast("int").alias("days_seen"),
        F.median(turnover_pct()).alias("median_movement"),
        F.max(turnover_pct()).alias("max_movement"),
    )
    ranked = top_n_per_group(
        weekly_stats, ["week_start"], [F.desc("median_movement"), "gecko_id"], top_n
    )
    return ranked.select(
        "week_start", "place", *weekly_stats.drop("week_start").columns
    )


@job
def daily_market_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all coins by market cap each day, with their market share and rank change."""
    return rank_by_market_cap(read_input(spark, data_dir, "market_history"))


@job
def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's ten biggest gainers and ten biggest losers."""
    return top_movers(read_input(spark, data_dir, "market_history"))


@job
def turnover_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each week's top 20 coins by median turnover (percentage of supply traded)."""
    return weekly_turnover_leaders(read_input(spark, data_dir, "market_history"))
