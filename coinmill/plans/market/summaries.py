"""Market-wide summary statistics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.functions.metrics import days_since_high, days_since_low
from coinmill.functions.numbers import finite_or_null, positive_or_null, sum_positive
from coinmill.operators.history import (
    COIN_DAY_KEY,
    get_daily_closes,
    get_latest_snapshots,
)
from coinmill.operators.ranking import exact_medians
from coinmill.registry import job
from coinmill.runtime import materialize
from coinmill.sources.inputs import read_input


def _sum_of_squared_shares(cap: Column) -> Column:
    """Compute the Herfindahl index in one pass, rescaling extreme caps to avoid over/underflow."""

    def compute_scaled(factor: float) -> Column:
        return F.try_divide(
            F.sum(F.pow(cap * factor, 2)), F.pow(F.sum(cap * factor), 2)
        )

    return (
        F.when(F.max(cap) > 1e100, compute_scaled(1e-200))
        .when(F.max(cap) < 1e-100, compute_scaled(1e200))
        .otherwise(compute_scaled(1))
    )


def daily_overview(history: DataFrame) -> DataFrame:
    """Compute daily total market cap, volume, advancer and decliner counts, and concentration."""
    closes = materialize(
        get_daily_closes(
            history, "market_cap", "total_volume", "price_change_percentage_24h"
        ).select(
            *COIN_DAY_KEY,
            positive_or_null("market_cap").alias("cap"),
            "total_volume",
            finite_or_null("price_change_percentage_24h").alias("change"),
        )
    )
    cap, change = F.col("cap"), F.col("change")
    totals = {
        "coins": F.count("*"),
        "total_market_cap": sum_positive(cap),
        "total_volume": sum_positive("total_volume"),
        "advancers": F.count_if(change > 0),
        "decliners": F.count_if(change < 0),
    }
    shares = {
        "top_share": F.max(cap) / F.sum(cap),
        "concentration": _sum_of_squared_shares(cap),
    }
    daily_stats = closes.groupBy("utc_day").agg(
        *[expr.alias(name) for name, expr in (totals | shares).items()]
    )
    medians = exact_medians(closes, ["utc_day"], "change", unique="gecko_id")
    return daily_stats.join(medians, "utc_day", "left").select(
        "utc_day", *totals, F.col("median").alias("median_change"), *shares
    )


def _age_bucket(days: Column) -> Column:
    return (
        F.when(days.isNull(), "unknown")
        .when(days < 0, "future")
        .when(days <= 30, "month")
        .when(days <= 365, "year")
        .otherwise("older")
    )


def age_cohorts(history: DataFrame) -> DataFrame:
    """Group coins by all-time high and low age, labeling subtotals and the grand total 'all'."""
    columns = (
        "last_updated",
        "ath_date",
        "atl_date",
        "market_cap",
        "ath_change_percentage",
    )
    buckets = {
        "ath_band": _age_bucket(days_since_high()),
        "atl_band": _age_bucket(days_since_low()),
    }
    return (
        get_latest_snapshots(history, *columns)
        .withColumns(buckets)
        .cube(*buckets)
        .agg(
            F.count("*").alias("coins"),
            sum_positive("market_cap").alias("total_market_cap"),
            F.avg(finite_or_null("ath_change_percentage")).alias("mean_ath_change"),
        )
        .fillna("all", list(buckets))
    )


@job
def market_overview_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the whole market per day: size, volume, breadth and concentration."""
    return daily_overview(read_input(spark, data_dir, "market_history"))


@job
def extreme_age_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate coins by time since their all-time high and low, with subtotals."""
    return age_cohorts(read_input(spark, data_dir, "market_history"))
