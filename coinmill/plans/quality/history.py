"""Data quality checks for market history: profiling, validation, freshness, gaps and outliers."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from coinmill.functions.numbers import finite_or_null, nan_to_null, is_finite
from coinmill.functions.times import days_between, hours_between, utc_day
from coinmill.operators.history import QUOTE_KEY, has_quote_key, quotes
from coinmill.operators.series import (
    Series,
    quote_series,
    with_bounded_window,
    with_lag,
)
from coinmill.registry import job
from coinmill.schemas import MARKET_FIELDS, NUMBER_FIELDS, TIME_FIELDS
from coinmill.sources.inputs import read_input


def _field_summary(name: str) -> Column:
    value, zero = F.col(name), F.lit(0).cast("bigint")
    blank_count = zero
    non_finite_count = zero
    finite_value = F.lit(None).cast("double")
    if name in NUMBER_FIELDS:
        blank_count = F.count_if(value == 0)
        non_finite_count = F.count_if(~is_finite(name))
        finite_value = finite_or_null(name)
    elif name not in TIME_FIELDS:
        blank_count = F.count_if(value == "")
    return F.struct(
        F.lit(name).alias("field_name"),
        F.count("*").alias("row_count"),
        F.count_if(value.isNull()).alias("null_count"),
        blank_count.alias("blank_count"),
        non_finite_count.alias("non_finite_count"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
    )


def profile_fields(history: DataFrame) -> DataFrame:
    """Compute null, blank and non-finite counts and the finite range per load day and field."""
    grouped = history.groupBy(utc_day("loaded_at").alias("load_day"))
    summaries = grouped.agg(
        F.array(*map(_field_summary, MARKET_FIELDS)).alias("fields")
    )
    return summaries.select("load_day", F.inline("fields"))


def snapshot_rules() -> dict[str, Column]:
    """Map rule names to violation conditions. Null or NaN non-key values are not violations."""
    price = nan_to_null("current_price")
    low = nan_to_null("low_24h")
    high = nan_to_null("high_24h")
    quoted_at = F.col("last_updated")
    return {
        "no_key": ~has_quote_key() | (F.col("gecko_id") == ""),
        "price_not_positive": price <= 0,
        "negative_volume": nan_to_null("total_volume") < 0,
        "low_above_high": low > high,
        "price_outside_range": (price < low) | (price > high),
        "price_above_ath": price > nan_to_null("ath"),
        "price_below_atl": price < nan_to_null("atl"),
        "negative_atl": nan_to_null("atl") < 0,
        "supply_above_max": nan_to_null("circulating_supply")
        > nan_to_null("max_supply"),
        "extreme_in_future": (F.col("ath_date") > quoted_at)
        | (F.col("atl_date") > quoted_at),
        "quote_after_load": quoted_at > F.col("loaded_at"),
    }


def find_violations(history: DataFrame) -> DataFrame:
    """Return one row per stored snapshot and violated rule."""
    violated_rules = F.array(
        *[F.when(condition, name) for name, condition in snapshot_rules().items()]
    )
    rule_results = history.select(
        "doc_id", F.explode(violated_rules).alias("rule_name"), "gecko_id"
    )
    return rule_results.filter(F.col("rule_name").isNotNull())


def classify_coin_freshness(history: DataFrame, max_age_hours: float = 72) -> DataFrame:
    """Classify each coin as 'dropped' (no longer loaded), 'frozen' (stale quote) or 'fresh'.

    Ages are relative to the latest load in the history, not to wall-clock time.
    """
    quote_stats = (
        history.filter(F.col("gecko_id").isNotNull())
        .groupBy(*QUOTE_KEY)
        .agg(F.count("*").alias("repeats"), F.max("loaded_at").alias("loaded_at"))
    )
    coin_stats = quote_stats.groupBy("gecko_id").agg(
        F.max("loaded_at").alias("last_loaded_at"),
        F.max("last_updated").alias("last_quote_at"),
        F.zeroifnull(F.max_by("repeats", "last_updated")).alias("repeats"),
    )
    freshness = (
        F.when(hours_between("last_loaded_at", "now") > max_age_hours, "dropped")
        .when(F.col("age_hours") <= max_age_hours, "fresh")
        .otherwise("frozen")
    )
    return (
        coin_stats.withColumn("now", history.agg(F.max("loaded_at")).scalar())
        .withColumn("age_hours", hours_between("last_quote_at", "now"))
        .withColumn("freshness", freshness)
        .drop("now")
    )


def find_gaps(history: DataFrame, min_hours: float = 24) -> DataFrame:
    """Find gaps longer than ``min_hours`` between each coin's consecutive quotes."""
    quote_times = history.filter(has_quote_key()).select(*QUOTE_KEY).distinct()
    lagged = with_lag(quote_times, quote_series(history), gap_start="last_updated")
    return lagged.select(
        "gecko_id",
        "gap_start",
        F.col("last_updated").alias("gap_end"),
        hours_between("gap_start", "last_updated").alias("gap_hours"),
        (days_between("gap_start", "last_updated") - 1).alias("missing_days"),
    ).filter(F.col("gap_hours") > min_hours)


def with_rolling_median(prices: DataFrame, series: Series, radius: int) -> DataFrame:
    """Add ``median_price`` and window size (``neighbourhood``) over ``radius`` rows each side."""

    def collect_prices(window: WindowSpec) -> dict[str, Column]:
        return {
            "nearby": F.collect_list("current_price").over(
                window.rowsBetween(-radius, radius)
            )
        }

    count = F.size("nearby")
    sorted_prices = F.sort_array("nearby")
    lower, upper = (
        F.get(sorted_prices, F.shiftright(n, 1)) for n in (count - 1, count)
    )
    return (
        with_bounded_window(prices, series, collect_prices, before=radius, after=radius)
        .withColumns({"neighbourhood": count, "median_price": lower / 2 + upper / 2})
        .drop("nearby")
    )


def find_outliers(history: DataFrame, radius: int = 5, factor: float = 4) -> DataFrame:
    """Find quotes more than ``factor`` times above or below their rolling median."""
    ratio = F.col("ratio")
    return (
        with_rolling_median(quotes(history, "doc_id"), quote_series(history), radius)
        .withColumn("ratio", F.try_divide("current_price", "median_price"))
        .filter(
            (F.col("neighbourhood") >= radius)
            & ((ratio > factor) | (ratio < 1 / factor))
        )
        .select(
            "doc_id",
            *QUOTE_KEY,
            "current_price",
            "neighbourhood",
            "median_price",
            "ratio"
        )
    )


@job
def market_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every market field per load day to detect missing or out-of-range values."""
    return profile_fields(read_input(spark, data_dir, "market_history"))


@job
def market_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored snapshots with invalid or inconsistent values."""
    return find_violations(read_input(spark, data_dir, "market_history"))


@job
def stale_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each coin's quotes are fresh, stale at the source, or no longer ingested."""
    return classify_coin_freshness(read_input(spark, data_dir, "market_history"))


@job
def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gaps longer than a day in each coin's history to identify ranges to backfill."""
    return find_gaps(read_input(spark, data_dir, "market_history"))


@job
def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bad ticks: prices that deviate sharply from the coin's centered rolling median."""
    return find_outliers(read_input(spark, data_dir, "market_history"))
