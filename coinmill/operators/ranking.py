"""Exact row numbers, ranks and medians within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinmill.functions.numbers import nan_to_null
from coinmill.operators.joins import Lookup
from coinmill.runtime import materialize

_SLICE = "_slice"
_ROW_NO = "_row_no"


def by_market_cap() -> list[Column]:
    """Return the sort order for market listings: market cap descending, nulls last, then coin id."""
    return [nan_to_null("market_cap").desc_nulls_last(), F.col("gecko_id")]


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``place``.

    Spark applies the limit in every task before the shuffle, so large groups cost nothing extra.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def with_row_numbers(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group, and ``group_size``.

    ``group_by`` may be empty and its columns must be non-null; ``order_by`` must be unique within
    a group. Rows are range-partitioned and numbered per partition, so the window over a whole
    group only processes one count per partition.
    """
    partitioned = df.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    id_columns = {
        _SLICE: F.spark_partition_id(),
        _ROW_NO: F.monotonically_increasing_id(),
    }
    # Spark resamples the range boundaries on every action; materialize to keep them stable.
    numbered = materialize(partitioned.withColumns(id_columns))
    running_window = Window.partitionBy(*group_by).orderBy(_SLICE)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        numbered.groupBy(*group_by, _SLICE)
        .agg(F.count("*").alias("size"), F.max(_ROW_NO).alias("last_row_no"))
        .select(
            *group_by,
            _SLICE,
            (F.sum("size").over(running_window) - F.col("last_row_no")).alias("_shift"),
            F.sum("size").over(group_window).alias("group_size"),
        )
    )
    joined = Lookup(offsets, [*group_by, _SLICE]).join_to(numbered, spread_by=[_ROW_NO])
    return joined.withColumn("place", F.col(_ROW_NO) + F.col("_shift")).drop(
        *id_columns, "_shift"
    )


def with_ranks(numbered: DataFrame, tie: Sequence[str]) -> DataFrame:
    """Add ``rank`` to `with_row_numbers` output: the lowest ``place`` of rows equal on ``tie``."""
    ranks = numbered.groupBy(*tie).agg(
        F.min("place").alias("rank"), F.count("*").alias("rows")
    )
    tied_ranks = Lookup(ranks.filter(F.col("rows") > 1).drop("rows"), tie)
    ranked = tied_ranks.join_to(numbered, spread_by=["place"], how="left")
    return ranked.withColumn("rank", F.coalesce("rank", "place"))


def exact_medians(
    df: DataFrame, group_by: Sequence[str], value_col: str, unique: str
) -> DataFrame:
    """Compute the ``median`` of each group's non-null values without collecting them in one task.

    The ``unique`` column is the tiebreaker for rows of a group that have the same value.
    """
    numbered = with_row_numbers(
        df.select(*group_by, value_col, unique).dropna(), group_by, [value_col, unique]
    )
    middle_rows = numbered.filter(
        F.abs(F.col("place") - (F.col("group_size") + 1) / 2) < 1
    )
    return middle_rows.groupBy(*group_by).agg(
        (F.min(value_col) / 2 + F.max(value_col) / 2).alias("median")
    )
