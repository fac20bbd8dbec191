"""Age-based downsampling of market history that preserves each coin's daily coverage and close."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.functions.numbers import is_positive
from coinmill.functions.times import days_between, period_index
from coinmill.operators.history import has_quote_key
from coinmill.registry import job
from coinmill.runtime import materialize_as_parquet
from coinmill.sources.inputs import read_input
from coinmill.sources.tables import Table


def mark_for_retention(
    history: DataFrame, full_days: int = 7, hourly_days: int = 30
) -> DataFrame:
    """Add a retention ``tier``, by age in UTC days as of the latest load, and a ``kept`` flag.

    All rows newer than ``full_days`` are retained. Older rows are downsampled to one per coin and
    hour up to ``hourly_days``, then to one per coin and day. Each bucket retains its latest row
    with a valid price, falling back to its latest row. Rows without a key are not retained.
    """
    age_days = days_between("last_updated", history.agg(F.max("loaded_at")).scalar())
    tier = (
        F.when(~has_quote_key(), "unkeyed")
        .when(age_days < full_days, "full")
        .when(age_days < hourly_days, "hourly")
        .otherwise("daily")
    )
    tiered = history.withColumn("tier", tier)
    hour_bucket, day_bucket = (period_index("last_updated", hours) for hours in (1, 24))
    priority = F.struct(
        is_positive("current_price").eqNullSafe(True), "last_updated", "doc_id"
    )
    retained_ids = (
        tiered.filter(F.col("tier").isin("hourly", "daily"))
        .groupBy(
            "gecko_id",
            "tier",
            F.when(F.col("tier") == "hourly", hour_bucket).otherwise(day_bucket),
        )
        .agg(F.max(priority)["doc_id"].alias("doc_id"))
        .select("doc_id", F.lit(True).alias("kept"))
    )
    is_retained = F.coalesce("kept", F.col("tier") == "full")
    return tiered.join(retained_ids, "doc_id", "left").withColumn("kept", is_retained)


def apply_retention(
    history: DataFrame,
    target: Table,
    archive: Table,
    full_days: int = 7,
    hourly_days: int = 30,
) -> DataFrame:
    """Overwrite ``target`` with the retained rows and append the rest to ``archive`` if absent.

    Nothing is committed unless the two tables account for every input row. Returns the marked rows.
    """
    marked = materialize_as_parquet(mark_for_retention(history, full_days, hourly_days))
    retained, to_archive = (
        marked.filter(condition).select(*history.columns)
        for condition in ("kept", "NOT kept")
    )
    archived_count = 0
    if archive.exists():
        archived_ids = archive.read().select("doc_id")
        archived_count = to_archive.join(archived_ids, "doc_id", "left_semi").count()
        to_archive = to_archive.join(archived_ids, "doc_id", "left_anti")
    # The archive is committed first, so a failure between the two commits causes no data loss.
    with target.replacing(retained) as staged_target, archive.appending(
        to_archive
    ) as staged_archive:
        actual_count = staged_target.count() + staged_archive.count() + archived_count
        expected_count = history.count()
        if actual_count != expected_count:
            raise RuntimeError(
                f"the tables would hold {actual_count} rows of the input's {expected_count}"
            )
    return marked


@job
def history_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retain recent snapshots, downsample older ones to hourly then daily, and archive the rest."""
    tables = Table.scratch(spark, "thinned-history"), Table.scratch(
        spark, "archived-history"
    )
    marked = apply_retention(read_input(spark, data_dir, "market_history"), *tables)
    return marked.select("doc_id", "gecko_id", "last_updated", "tier", "kept")
