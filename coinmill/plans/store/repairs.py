"""Market history repairs and backfills. Each writes a new table without modifying its input."""

import operator
from collections.abc import Collection
from datetime import date, datetime, time, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from coinmill.functions.metrics import snapshot_metrics
from coinmill.functions.numbers import is_finite, is_positive
from coinmill.functions.times import utc_day
from coinmill.registry import job
from coinmill.schemas import MARKET_FIELDS, METRICS
from coinmill.sources.inputs import read_input
from coinmill.sources.tables import DailyTable, Table

_FRACTIONAL_FIELDS = [
    name for name, dtype in MARKET_FIELDS.items() if isinstance(dtype, FractionalType)
]


def _is_negative_zero(value: Column) -> Column:
    return (value == 0) & value.cast("string").startswith("-")


def deduplicate_snapshots(history: DataFrame) -> DataFrame:
    """Return each distinct snapshot with its lowest ``doc_id``, row count and load time range."""
    # Grouping normalizes -0.0 to 0.0, so a bitmask (one bit per field) preserves the signs of the
    # retained row.
    negative_zero_mask = sum(
        F.when(_is_negative_zero(F.col(name)), 1 << bit).otherwise(0)
        for bit, name in enumerate(_FRACTIONAL_FIELDS)
    )
    deduplicated = history.groupBy(*MARKET_FIELDS).agg(
        F.min("doc_id").alias("doc_id"),
        F.min_by(negative_zero_mask, "doc_id").alias("signs"),
        F.count("*").alias("copies"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    signed_cols = {
        name: F.when(F.getbit("signs", F.lit(bit)) == 1, -F.col(name)).otherwise(
            F.col(name)
        )
        for bit, name in enumerate(_FRACTIONAL_FIELDS)
    }
    return deduplicated.withColumns(signed_cols).select(
        "doc_id", *MARKET_FIELDS, "copies", "first_loaded_at", "last_loaded_at"
    )


def compact_history(history: DataFrame, target: Table) -> DataFrame:
    """Write the deduplicated history, committing only if ``copies`` sums to the input row count."""
    with target.replacing(deduplicate_snapshots(history)) as staged:
        actual_count = staged.agg(F.zeroifnull(F.sum("copies"))).first()[0]
        expected_count = history.count()
        if actual_count != expected_count:
            raise RuntimeError(
                f"the new table accounts for {actual_count} rows of the input's {expected_count}"
            )
    return target.read()


def repair_all_time_lows(history: DataFrame) -> DataFrame:
    """Recompute ``atl`` where it duplicates ``ath_change_percentage``, preserving other columns.

    The low is derived from ``current_price`` and ``atl_change_percentage``. ``outcome`` is
    'intact', 'repaired', or 'lost' if either input is invalid; ``stored_atl`` keeps the old value.
    """
    atl_change_pct = F.col("atl_change_percentage")
    is_corrupt = is_finite("atl") & (F.col("atl") == F.col("ath_change_percentage"))
    is_recoverable = (
        is_corrupt
        & is_positive("current_price")
        & is_finite(atl_change_pct)
        & (atl_change_pct > -100)
    )
    derived_atl = F.try_divide("current_price", 1 + atl_change_pct / 100)
    return history.withColumns(
        {
            "stored_atl": F.col("atl"),
            "atl": F.when(is_recoverable, derived_atl)
            .when(is_corrupt, None)
            .otherwise(F.col("atl")),
            "outcome": F.when(is_recoverable, "repaired")
            .when(is_corrupt, "lost")
            .otherwise("intact"),
        }
    )


def _is_quoted_on(day: date | None) -> Column:
    """Build a UTC day filter directly on ``last_updated`` to allow predicate pushdown."""
    if day is None:
        return F.col("last_updated").isNull()
    start = datetime.combine(day, time(), timezone.utc)
    return (F.col("last_updated") >= start) & (
        F.col("last_updated") < start + timedelta(days=1)
    )


def backfill_metrics(
    history: DataFrame, target: DailyTable, days: Collection[date | None] | None = None
) -> DataFrame:
    """Write the history with its metrics, partitioned by UTC day, and return the rows written.

    If ``days`` is given, only those partitions are overwritten; a None entry selects undated rows.
    """
    if days is not None:
        history = history.filter(
            reduce(operator.or_, map(_is_quoted_on, days), F.lit(False))
        )
    enriched = history.withColumns(
        {"utc_day": utc_day("last_updated"), **snapshot_metrics()}
    )
    return (
        target.replace(enriched)
        if days is None
        else target.replace_days(enriched, days)
    )


@job
def market_history_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates left in the stored history by repeated appends."""
    history = read_input(spark, data_dir, "market_history")
    return compact_history(history, Table.scratch(spark, "compacted-history"))


@job
def legacy_atl_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the all-time low in legacy rows that store a percentage in ``atl``."""
    repaired = repair_all_time_lows(read_input(spark, data_dir, "market_history"))
    written = Table.scratch(spark, "repaired-history").replace(repaired)
    return written.select("doc_id", "gecko_id", "stored_atl", "atl", "outcome")


@job
def metrics_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the three metrics over the full history, partitioned by day for per-day reruns."""
    history = read_input(spark, data_dir, "market_history")
    written = backfill_metrics(
        history, DailyTable.scratch(spark, "history-with-metrics")
    )
    return written.select("doc_id", "gecko_id", "utc_day", *METRICS)
