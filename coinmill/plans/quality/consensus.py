"""Hourly median consensus prices across sources, and per-source reliability metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinmill.functions.numbers import is_positive
from coinmill.functions.times import hour_start, hours_between
from coinmill.operators.latest import last_per_key
from coinmill.registry import job
from coinmill.sources.inputs import read_input

# Quotes older than this at fetch time are excluded from the consensus.
STALE_HOURS = 6
# Maximum relative deviation from the consensus before a price is flagged as an outlier.
TOLERANCE = 0.05
# Minimum number of fresh prices needed to identify an outlier.
QUORUM = 3

_COIN_HOUR_KEY = ["gecko_id", "hour_start"]


def compare_sources(source_quotes: DataFrame) -> DataFrame:
    """Compare each source's latest price per coin and fetch hour with the median fresh price.

    Quotes are deduplicated to one per source, so the source count bounds each window partition.
    """
    valid_quotes = source_quotes.filter(
        F.isnotnull("gecko_id") & is_positive("current_price")
    )
    is_fresh = (hours_between("last_updated", "fetched_at") <= STALE_HOURS).eqNullSafe(
        True
    )
    hourly_quotes = valid_quotes.withColumns(
        {"hour_start": hour_start("fetched_at"), "fresh": is_fresh}
    )
    latest_quotes = last_per_key(
        hourly_quotes,
        [*_COIN_HOUR_KEY, "base_url"],
        ["fetched_at", "quote_id"],
        ["current_price", "fresh"],
    )
    fresh_price = F.when(F.col("fresh"), F.col("current_price"))
    window = Window.partitionBy(*_COIN_HOUR_KEY)
    comparisons = latest_quotes.withColumns(
        {
            "votes": F.count(fresh_price).over(window),
            "consensus_price": F.median(fresh_price).over(window),
        }
    )
    is_outlier = F.abs(fresh_price / F.col("consensus_price") - 1) > TOLERANCE
    return comparisons.withColumn("off", F.when(F.col("votes") >= QUORUM, is_outlier))


def compute_hourly_consensus(comparisons: DataFrame) -> DataFrame:
    """Return the consensus price and source, fresh price and outlier counts per coin and hour."""
    return comparisons.groupBy(*_COIN_HOUR_KEY).agg(
        F.count("*").alias("sources"),
        F.max("votes").alias("votes"),
        F.max("consensus_price").alias("consensus_price"),
        F.count_if("off").alias("dissenters"),
    )


def summarize_source_quality(comparisons: DataFrame) -> DataFrame:
    """Classify each source by its counts of stale, comparable and outlier hourly prices."""
    source_counts = comparisons.groupBy("base_url").agg(
        F.count("*").alias("prices"),
        F.count_if(~F.col("fresh")).alias("stale"),
        F.count("off").alias("compared"),
        F.count_if("off").alias("off"),
    )
    verdict = (
        F.when(2 * F.col("stale") > F.col("prices"), "stuck")
        .when(F.col("compared") == 0, "unchecked")
        .when(2 * F.col("off") > F.col("compared"), "mispriced")
        .otherwise("sound")
    )
    return source_counts.withColumn("verdict", verdict)


@job
def consensus_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the consensus price per coin and hour across sources, excluding stale quotes."""
    return compute_hourly_consensus(
        compare_sources(read_input(spark, data_dir, "source_quotes"))
    )


@job
def source_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify sources whose quotes are mostly stale or mostly deviate from the consensus."""
    return summarize_source_quality(
        compare_sources(read_input(spark, data_dir, "source_quotes"))
    )
