"""Exponentially weighted moving average (EWMA) of irregularly spaced prices, with no per-coin loop.

With ``t`` measured in half-lives, the recurrence ``s = w * s + (1 - w) * price`` unrolls to

    s[n] = sum over i <= n of (1 - w[i]) * price[i] * 2 ** (t[i] - t[n])

This is a running sum, so it can be computed per segment and carried forward. A segment is one block
of a coin's series within one epoch of 64 half-lives. Exponents are relative to the end of the epoch
(the ``era`` column), which prevents overflow regardless of the length of the history.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinmill.functions.times import add_hours, hours_between, period_start
from coinmill.operators.history import QUOTE_KEY, quotes
from coinmill.operators.series import BLOCK, quote_series
from coinmill.registry import job
from coinmill.sources.inputs import read_input

HALF_LIFE_HOURS = 24
EPOCH_HOURS = 64 * HALF_LIFE_HOURS

_SEGMENT_KEY = ["gecko_id", "era", BLOCK]


def _decay_factor(start: Column | str, end: Column | str) -> Column:
    return F.pow(0.5, hours_between(start, end) / HALF_LIFE_HOURS)


def _ewma_contribution(price: str, time: str, previous_time: Column) -> Column:
    """Return a quote's EWMA term, decayed to the end of its epoch; the first quote has alpha 1."""
    rate = -math.log(2) / HALF_LIFE_HOURS
    alpha = F.coalesce(-F.expm1(rate * hours_between(previous_time, time)), F.lit(1.0))
    return F.col(price) * alpha * _decay_factor(time, "era")


def _compute_initial_sums(segments: DataFrame) -> DataFrame:
    """Compute the running sum through each segment's first quote, decayed to its epoch's end."""
    coin_window = Window.partitionBy("gecko_id").orderBy("first_at")
    preceding_window = coin_window.rowsBetween(Window.unboundedPreceding, -1)
    epoch = F.col("era")
    segment_total = F.col("first") + F.col("rest")
    epoch_prefix_sum = F.zeroifnull(
        F.sum(segment_total).over(preceding_window.partitionBy("gecko_id", "era"))
    )
    epoch_total = F.when(
        F.col("ends_era"),
        F.struct(epoch, (F.col("in_era") + segment_total).alias("sum")),
    )
    prior_epochs_sum = F.aggregate(
        "past_eras",
        F.lit(0.0),
        lambda acc, prior: acc + prior["sum"] * _decay_factor(prior["era"], epoch),
    )
    return (
        segments.withColumn(
            "first",
            _ewma_contribution(
                "first_price", "first_at", F.lag("last_at").over(coin_window)
            ),
        )
        .withColumns(
            {
                "in_era": epoch_prefix_sum,
                "ends_era": F.lead("era").over(coin_window) != epoch,
            }
        )
        # The array stays small: one element per 64 days of the coin's history.
        .withColumn("past_eras", F.collect_list(epoch_total).over(preceding_window))
        .select(
            *_SEGMENT_KEY,
            (prior_epochs_sum + F.col("in_era") + F.col("first")).alias("opening")
        )
    )


def compute_ewma(history: DataFrame) -> DataFrame:
    """Compute each quote's ``smoothed_price`` as an EWMA with a one-day half-life."""
    segment_window = Window.partitionBy(*_SEGMENT_KEY).orderBy("last_updated")
    previous_time = F.lag("last_updated").over(segment_window)
    contribution = F.when(
        previous_time.isNotNull(),
        _ewma_contribution("current_price", "last_updated", previous_time),
    )
    epoch_end = add_hours(period_start("last_updated", EPOCH_HOURS), EPOCH_HOURS)
    ticks = (
        quote_series(history)
        .with_blocks(quotes(history))
        .withColumns({"era": epoch_end, BLOCK: F.zeroifnull(BLOCK)})
        .withColumn("intake", contribution.otherwise(0.0))
    )
    segments = ticks.groupBy(*_SEGMENT_KEY).agg(
        F.min("last_updated").alias("first_at"),
        F.min_by("current_price", "last_updated").alias("first_price"),
        F.max("last_updated").alias("last_at"),
        F.sum("intake").alias("rest"),
    )
    smoothed = (
        F.col("opening") + F.sum("intake").over(segment_window)
    ) * _decay_factor("era", "last_updated")
    return ticks.join(_compute_initial_sums(segments), _SEGMENT_KEY).select(
        *QUOTE_KEY, "current_price", smoothed.alias("smoothed_price")
    )


@job
def smoothed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an EWMA of each coin's irregularly spaced prices, with a 24-hour half-life."""
    return compute_ewma(read_input(spark, data_dir, "market_history"))
