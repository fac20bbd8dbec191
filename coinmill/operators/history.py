"""Cleaned, deduplicated views of the market and catalog histories, used by the reports.

Both histories are append-only, so they contain duplicates and corrections. Each view takes the
columns to include, and only those are read and shuffled.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coinmill.functions.numbers import is_positive
from coinmill.functions.times import utc_day
from coinmill.operators.latest import last_per_key

QUOTE_KEY = ("gecko_id", "last_updated")
QUOTE_ORDER = ("last_updated", "doc_id")
COIN_DAY_KEY = ("gecko_id", "utc_day")


def has_quote_key() -> Column:
    """Check that a snapshot has a non-null coin ID and timestamp."""
    return F.col("gecko_id").isNotNull() & F.col("last_updated").isNotNull()


def has_valid_price() -> Column:
    """Check that a snapshot has a non-null key and a finite, positive price."""
    return has_quote_key() & is_positive("current_price")


def get_latest_snapshots(history: DataFrame, *columns: str) -> DataFrame:
    """Return the latest snapshot for each coin, ignoring rows with null keys."""
    return last_per_key(
        history.filter(has_quote_key()), ["gecko_id"], QUOTE_ORDER, columns
    )


def quotes(history: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate valid-price snapshots by coin and timestamp, keeping the highest ``doc_id``."""
    valid_df = history.filter(has_valid_price())
    return last_per_key(valid_df, QUOTE_KEY, ["doc_id"], ["current_price", *columns])


def get_daily_closes(history: DataFrame, *columns: str) -> DataFrame:
    """Return the last valid-price snapshot per coin and ``utc_day``, with its ``close_price``."""
    valid_df = history.filter(has_valid_price()).withColumn(
        "utc_day", utc_day("last_updated")
    )
    closes = last_per_key(
        valid_df, COIN_DAY_KEY, QUOTE_ORDER, ["current_price", *columns]
    )
    return closes.withColumnRenamed("current_price", "close_price")


def coin_day_window() -> WindowSpec:
    """Return a per-coin window ordered by day number, so range frames are measured in days.

    Expects one row per coin and day, which bounds partition size regardless of quote frequency.
    """
    return Window.partitionBy("gecko_id").orderBy(F.unix_date("utc_day"))


def previous_day_value(column: Column | str) -> Column:
    """Return the coin's value on the previous calendar day, or null if that day is missing."""
    window = coin_day_window()
    is_consecutive = F.datediff("utc_day", F.lag("utc_day").over(window)) == 1
    return F.when(is_consecutive, F.lag(column).over(window))


def build_return_vectors(history: DataFrame, min_returns: int) -> DataFrame:
    """Build a sparse vector of daily log returns for each coin that has at least ``min_returns``.

    ``id`` is the coin, ``indexes`` holds epoch days and ``values`` the matching returns, so both
    arrays are bounded by the number of days. Returns outside [-1, 1] are dropped as bad ticks.
    """
    log_return = F.log(F.col("close_price") / previous_day_value("close_price"))
    return (
        get_daily_closes(history)
        .withColumns({"day_no": F.unix_date("utc_day"), "log_return": log_return})
        .filter(F.col("log_return").between(-1, 1))
        .groupBy("gecko_id")
        .agg(F.collect_list(F.struct("day_no", "log_return")).alias("days"))
        .filter(F.size("days") >= min_returns)
        .select("gecko_id", "days.day_no", "days.log_return")
        .toDF("id", "indexes", "values")
    )


def get_latest_entries(catalog: DataFrame, *columns: str) -> DataFrame:
    """Return the most recently loaded catalog entry for each coin."""
    valid_df = catalog.filter(F.col("gecko_id").isNotNull())
    return last_per_key(valid_df, ["gecko_id"], ["loaded_at", "doc_id"], columns)
