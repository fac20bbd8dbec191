"""Trailing 24-hour statistics for each quote.

Spark recomputes a sliding frame for every row, which is quadratic for a frequently quoted coin. A
24-hour window can instead be split in two: the current day up to the quote, and the previous day
from the same time onward. Adding a copy of each quote shifted forward by 24 hours turns both parts
into running aggregates within a single day.

Quotes are partitioned by coin and multi-day period, and the copies are created after the shuffle to
reduce its size. Only skewed periods are copied first and then partitioned by day.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.functions.numbers import relative_change
from coinmill.functions.times import add_hours, utc_day
from coinmill.operators.history import COIN_DAY_KEY, QUOTE_KEY, quotes
from coinmill.operators.joins import Lookup
from coinmill.operators.latest import last_per_key
from coinmill.operators.series import Aggregates, Series, with_running_aggregates
from coinmill.registry import job
from coinmill.runtime import hot_key_threshold, materialize
from coinmill.sources.inputs import read_input

WINDOW_HOURS = 24
REPORTED_COLUMNS = ("high_24h", "low_24h", "price_change_percentage_24h")
# Each period overlaps the previous by two days, so shorter periods would shuffle more quotes twice.
PERIOD_DAYS = 30
# Hash partitioning is balanced only if each period is a small fraction of a task's rows.
MIN_PERIODS_PER_TASK = 10

_COIN_PERIOD_KEY = ("gecko_id", "period")
# A shifted copy sorts before an original quote with the same timestamp.
_ORDER_COLUMNS = ("time", "is_own")
_TICK_COLUMNS = ("last_updated", "current_price")


def _period(day: Column | str) -> Column:
    return F.floor(F.unix_date(day) / PERIOD_DAYS)


def _assign_overlapping_periods(ticks: DataFrame) -> DataFrame:
    """Assign each row to its ``period``, and also to the next if it starts within two days."""
    day = utc_day("last_updated")
    periods = F.sequence(_period(day), _period(F.date_add(day, 2)))
    return ticks.withColumn("period", F.explode(periods))


def _drop_overlap_rows(df: DataFrame) -> DataFrame:
    """Keep only rows whose ``utc_day`` falls within their ``period``."""
    return df.filter(_period("utc_day") == F.col("period"))


def find_skewed_periods(history: DataFrame, max_rows: float) -> DataFrame:
    """Return (coin, period) keys with more than ``max_rows`` snapshots, including overlap rows."""
    counts = _assign_overlapping_periods(history).groupBy(*_COIN_PERIOD_KEY).count()
    return counts.filter(F.col("count") > max_rows).drop("count")


def _with_shifted_copies(ticks: DataFrame) -> DataFrame:
    """Emit each row twice: at its original ``time`` and ``utc_day``, and shifted 24 hours later."""
    shifted_time = add_hours("last_updated", WINDOW_HOURS)
    return (
        ticks.withColumn("is_own", F.explode(F.lit([True, False])))
        .withColumn(
            "time",
            F.when(F.col("is_own"), F.col("last_updated")).otherwise(shifted_time),
        )
        .withColumn("utc_day", utc_day("time"))
    )


def _price_aggregates(prefix: str, price: Column) -> Aggregates:
    return {
        f"{prefix}_count": (F.sum, price.isNotNull().cast("bigint")),
        f"{prefix}_high": (F.max, price),
        f"{prefix}_low": (F.min, price),
    }


def _baseline_aggregate() -> Aggregates:
    return {"base": (F.max, F.when(~F.col("is_own"), F.struct(*_TICK_COLUMNS)))}


def _with_daily_aggregates(
    df: DataFrame, day_series: Series, extra_aggs: Aggregates | None = None
) -> DataFrame:
    """Add aggregates for both parts of the window, and ``extra_aggs`` over the day's prior rows."""
    is_original = F.col("is_own")
    price = F.col("current_price")
    return with_running_aggregates(
        df,
        day_series,
        earlier={
            **_price_aggregates("today", F.when(is_original, price)),
            **(extra_aggs or {}),
        },
        later=_price_aggregates("yesterday", F.when(~is_original, price)),
    )


def _aggregate_windows_by_period(ticks: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition by coin and period, then compute copies, baselines and aggregates locally."""
    expanded = _with_shifted_copies(
        ticks.repartition(num_partitions, *_COIN_PERIOD_KEY)
    )
    # Order each period by day first so the daily windows can reuse the same sort.
    period_series = Series(None, _COIN_PERIOD_KEY, ["utc_day", *_ORDER_COLUMNS])
    day_series = Series(None, [*_COIN_PERIOD_KEY, "utc_day"], _ORDER_COLUMNS)
    return _with_daily_aggregates(
        _drop_overlap_rows(
            with_running_aggregates(expanded, period_series, _baseline_aggregate())
        ),
        day_series,
    ).drop("period")


def _aggregate_windows_by_day(ticks: DataFrame) -> DataFrame:
    """Aggregate quotes and shifted copies by day, splitting oversized days into blocks."""
    expanded = _with_shifted_copies(materialize(ticks))
    # Carry each day's last shifted copy into the next day, as the baseline until its first copy.
    shifted = expanded.filter(~F.col("is_own"))
    carryover = last_per_key(
        shifted, [*COIN_DAY_KEY, "period"], ["time"], [*_ORDER_COLUMNS, *_TICK_COLUMNS]
    )
    seeded = expanded.unionByName(
        carryover.withColumn("utc_day", F.date_add("utc_day", 1)), True
    )
    day_series = Series(_drop_overlap_rows(expanded), COIN_DAY_KEY, _ORDER_COLUMNS)
    return _with_daily_aggregates(
        _drop_overlap_rows(seeded).drop("period"), day_series, _baseline_aggregate()
    )


def _aggregate_windows(history: DataFrame) -> DataFrame:
    """Return quotes and shifted copies with their baseline (``base``) and both days' aggregates."""
    total_rows = history.count() or 1
    rows_per_task = hot_key_threshold(history.sparkSession, total_rows)
    # AQE would size partitions from the shuffle alone, ignoring the shifted copies added later.
    num_partitions = math.ceil(total_rows / rows_per_task)
    skewed_periods = Lookup(
        find_skewed_periods(history, rows_per_task / MIN_PERIODS_PER_TASK),
        _COIN_PERIOD_KEY,
    )
    ticks = _assign_overlapping_periods(materialize(quotes(history, *REPORTED_COLUMNS)))
    by_period = _aggregate_windows_by_period(
        skewed_periods.join_to(ticks, ["last_updated"], "left_anti"), num_partitions
    )
    by_day = _aggregate_windows_by_day(
        skewed_periods.join_to(ticks, ["last_updated"], "left_semi")
    )
    return by_period.unionByName(by_day)


def compute_trailing_stats(history: DataFrame) -> DataFrame:
    """Compute the trailing 24-hour quote count, high, low and price change for each quote.

    The baseline for the price change is the latest quote that is 24 to 48 hours older.
    """
    is_original = F.col("is_own")
    price = F.col("current_price")
    window_stats = _aggregate_windows(history)

    def baseline_within(hours: int) -> Column:
        is_recent = F.col("base.last_updated") >= add_hours("last_updated", -hours)
        return F.when(is_recent, F.col("base.current_price"))

    # A baseline that is exactly 24 hours old is also the first quote in the window.
    first_price = baseline_within(WINDOW_HOURS)
    baseline_price = baseline_within(2 * WINDOW_HOURS)
    interior_count = F.zeroifnull("yesterday_count") + F.zeroifnull("today_count")
    return window_stats.filter(is_original).select(
        *QUOTE_KEY,
        price,
        (first_price.isNotNull().cast("int") + interior_count + 1).alias("quotes_24h"),
        F.greatest(first_price, "yesterday_high", "today_high", price).alias(
            "seen_high"
        ),
        F.least(first_price, "yesterday_low", "today_low", price).alias("seen_low"),
        baseline_price.alias("base_price"),
        (relative_change(price, baseline_price) * 100).alias("seen_change_percentage"),
        *REPORTED_COLUMNS,
    )


@job
def trailing_24h_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the 24-hour high, low and change from quotes to validate the reported values."""
    return compute_trailing_stats(read_input(spark, data_dir, "market_history"))
