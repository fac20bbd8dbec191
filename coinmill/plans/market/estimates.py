"""Single-pass approximate aggregations that shuffle only fixed-size sketches."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.functions.metrics import has_valid_turnover, turnover_pct
from coinmill.functions.times import utc_day, week_start
from coinmill.operators.history import QUOTE_KEY, has_quote_key
from coinmill.operators.messages import decode
from coinmill.registry import job
from coinmill.schemas import MARKETS_TOPIC, market_fields
from coinmill.sources.inputs import read_input
from coinmill.sources.logs import recorded_log
from coinmill.sources.tables import KeyedTable

# A theta sketch keeps the 2**14 smallest hashes: exact up to that size, 0.8% standard error beyond.
# Unlike HyperLogLog, its estimate is unaffected by row order or duplicates.
THETA_BITS = 14
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Counts are overestimated by at most about 3.5 / TRACKED_COINS of the total message count.
TRACKED_COINS = 10_000
MERGE_GROUPS = 256

_DISTINCT_COUNT_KEYS = {"coins": ["gecko_id"], "snapshots": QUOTE_KEY}


def build_daily_sketches(history: DataFrame) -> DataFrame:
    """Count rows and build theta sketches of distinct coins and snapshots per UTC day."""
    sketches = [
        F.theta_sketch_agg(F.xxhash64(*columns), THETA_BITS).alias(name)
        for name, columns in _DISTINCT_COUNT_KEYS.items()
    ]
    by_day = history.filter(has_quote_key()).groupBy(
        utc_day("last_updated").alias("utc_day")
    )
    return by_day.agg(F.count("*").alias("row_count"), *sketches)


def estimate_period_counts(daily_sketches: DataFrame) -> DataFrame:
    """Merge the sketches from `build_daily_sketches` into estimates per day, week and month."""
    day = F.col("utc_day")
    period_starts = {
        "day": day,
        "week": week_start(day),
        "month": F.trunc(day, "month"),
    }
    periods = F.map_from_arrays(
        F.lit(list(period_starts)), F.array(*period_starts.values())
    )
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(name, THETA_BITS)).alias(name)
        for name in _DISTINCT_COUNT_KEYS
    ]
    return (
        daily_sketches.select(
            "*", F.explode(periods).alias("period_kind", "period_start")
        )
        .groupBy("period_kind", "period_start")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def estimate_turnover_quantiles(history: DataFrame) -> DataFrame:
    """Compute approximate turnover quantiles per UTC day."""
    valid_rows = history.filter(
        F.col("last_updated").isNotNull() & has_valid_turnover()
    )
    quantiles = F.percentile_approx(
        turnover_pct(), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    daily_stats = valid_rows.groupBy(utc_day("last_updated").alias("utc_day")).agg(
        F.count("*").alias("row_count"), quantiles.alias("at")
    )
    quantile_columns = [
        F.col("at")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return daily_stats.select("utc_day", "row_count", *quantile_columns)


def find_frequent_coins(messages: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return coins whose estimated share of market messages is at least ``min_share``."""
    coins = decode(messages, market_fields("gecko_id")).dropna()
    # Merge in two stages so the final task does not receive a sketch from every input task.
    sketches = (
        coins.withColumn(
            "merge_group", F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS))
        )
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("messages"),
            F.expr(f"approx_top_k_accumulate(gecko_id, {TRACKED_COINS})").alias(
                "sketch"
            ),
        )
    )
    combine_sql = f"approx_top_k_combine(sketch, {TRACKED_COINS})"
    top_k_sql = f"approx_top_k_estimate({combine_sql}, {math.ceil(2 / min_share)})"
    # Group by a constant so empty input yields no rows; combining zero sketches would fail.
    merged = sketches.groupBy(F.lit(MARKETS_TOPIC)).agg(
        F.sum("messages").alias("total_messages"), F.expr(top_k_sql).alias("top")
    )
    estimates = merged.select(
        F.inline("top").alias("gecko_id", "estimated_messages"), "total_messages"
    )
    return estimates.filter(
        F.col("estimated_messages") >= min_share * F.col("total_messages")
    )


@job
def approx_active_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct coins and snapshots per day, week and month from stored daily sketches."""
    sketch_table = KeyedTable.scratch(spark, "daily-sketches", key=["utc_day"])
    sketch_table.upsert(
        build_daily_sketches(read_input(spark, data_dir, "market_history"))
    )
    return estimate_period_counts(sketch_table.read())


@job
def approx_turnover_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily distribution of turnover (percentage of supply traded)."""
    return estimate_turnover_quantiles(read_input(spark, data_dir, "market_history"))


@job
def approx_frequent_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coins that account for at least 0.5% of market messages, with estimated counts."""
    return find_frequent_coins(recorded_log(spark, data_dir).read(MARKETS_TOPIC))
