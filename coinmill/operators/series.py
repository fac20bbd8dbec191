"""Skew-tolerant window functions over series that may be too large for one task.

A window partitioned by coin would send every quote of the hottest coin to a single task. To avoid
this, a series above the hot key threshold is split into blocks of about that many rows, regardless
of how its rows are distributed in time. Each window covers one block plus a few carryover rows
from the other blocks. Results are exact for any choice of block boundaries.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F

from coinmill.operators.ranking import top_n_per_group
from coinmill.runtime import hot_key_threshold, materialize

BLOCK = "_block"
SAMPLES_PER_BLOCK = 32

_IS_CARRYOVER = "_carried"

# Maps each output column name to an aggregate function (`F.sum`, `F.min`, `F.max`) and its input.
Aggregates = Mapping[str, tuple[Callable[[Column], Column], Column]]
SortDirection = Callable[[str], Column]


class Series:
    """The partition ``key``, ascending sort ``order`` and hot key block boundaries for a window.

    Like Spark's range partition bounds, the boundaries come from a sample of ``rows`` whose size
    depends only on the number of tasks. ``rows`` is not used otherwise, so pass the cheapest table
    with a similar key and order distribution, e.g. the raw history instead of its cleaned quotes.
    Pass None to skip sampling and splitting for series that are known to be short.
    """

    def __init__(
        self, rows: DataFrame | None, key: Sequence[str], order: Sequence[str]
    ):
        self.key, self.order = list(key), list(order)
        self._locators = {"_key_hash": F.xxhash64(*key), "_place": F.struct(*order)}
        self._cuts, self.most_cuts = (
            (None, 0) if rows is None else self._place_cuts(rows)
        )

    def _place_cuts(self, rows: DataFrame) -> tuple[DataFrame | None, int]:
        row_count = rows.count()
        block_size = hot_key_threshold(rows.sparkSession, row_count)
        if row_count <= block_size:
            return None, 0
        fraction = min(1.0, SAMPLES_PER_BLOCK / block_size)
        sample = (
            rows.withColumns(self._locators)
            .select(*self._locators)
            .sample(fraction, seed=0)
        )
        sort_keys = F.sort_array(F.collect_list("_place"))
        boundaries = F.filter(
            sort_keys, lambda _, index: (index + 1) % round(fraction * block_size) == 0
        )
        hot_keys = (
            sample.groupBy("_key_hash")
            .agg(boundaries.alias("_cuts"))
            .filter(F.size("_cuts") > 0)
        )
        observation = Observation()
        materialized = materialize(
            hot_keys.observe(observation, F.max(F.size("_cuts")).alias("cuts"))
        )
        return materialized, observation.get["cuts"] or 0

    def with_blocks(self, rows: DataFrame) -> DataFrame:
        """Add `BLOCK`: the number of boundaries at or before the row; null for unsplit series."""
        if not self.most_cuts:
            return rows.withColumn(BLOCK, F.lit(None).cast("int"))
        # Safe to broadcast: there is about one boundary per task, regardless of data size.
        rows = rows.withColumns(self._locators).join(
            F.broadcast(self._cuts), "_key_hash", "left"
        )
        rows = rows.withColumn(BLOCK, F.when(F.isnotnull("_cuts"), 0))
        block = F.col(BLOCK)
        boundaries = F.col("_cuts")
        sort_key = F.col("_place")
        for bit in reversed(range(self.most_cuts.bit_length())):
            reached_boundary = F.get(boundaries, block + (2**bit - 1)) <= sort_key
            rows = rows.withColumn(
                BLOCK, F.when(reached_boundary, block + 2**bit).otherwise(block)
            )
        # The generator prevents predicate pushdown into the steps of this binary search.
        return rows.withColumn(BLOCK, F.explode(F.array(block))).drop(
            "_cuts", *self._locators
        )


def quote_series(snapshots: DataFrame) -> Series:
    """Define a series of snapshots partitioned by coin and ordered by quote time."""
    return Series(snapshots, ["gecko_id"], ["last_updated"])


def _union_carryover_rows(rows: DataFrame, carryover: DataFrame) -> DataFrame:
    return rows.unionByName(
        carryover.withColumn(_IS_CARRYOVER, F.lit(True)), allowMissingColumns=True
    )


def with_bounded_window(
    rows: DataFrame,
    series: Series,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    *,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add window columns that read at most ``before`` preceding and ``after`` following rows.

    The sort key must be unique within a series. Each block is padded with just those rows from
    beyond its boundaries, taken from several blocks if the adjacent one is too short.
    """
    rows = series.with_blocks(rows).withColumn(_IS_CARRYOVER, F.lit(False))
    hot_rows = rows.filter(F.isnotnull(BLOCK))
    block_key = [*series.key, BLOCK]

    def get_carryover_rows(
        n: int, direction: SortDirection, reverse: SortDirection
    ) -> DataFrame:
        boundary_rows = top_n_per_group(
            hot_rows, block_key, list(map(reverse, series.order)), n
        ).drop("place")
        series_window = Window.partitionBy(*series.key).orderBy(
            *map(direction, series.order)
        )
        target_blocks = F.collect_set(BLOCK).over(series_window.rowsBetween(1, n))
        carryover = boundary_rows.withColumn(
            BLOCK, F.array_remove(target_blocks, F.col(BLOCK))
        )
        return carryover.withColumn(BLOCK, F.explode(BLOCK))

    if series.most_cuts and before:
        rows = _union_carryover_rows(rows, get_carryover_rows(before, F.asc, F.desc))
    if series.most_cuts and after:
        rows = _union_carryover_rows(rows, get_carryover_rows(after, F.desc, F.asc))
    window = Window.partitionBy(*block_key).orderBy(*series.order)
    return (
        rows.withColumns(build_columns(window))
        .filter(~F.col(_IS_CARRYOVER))
        .drop(BLOCK, _IS_CARRYOVER)
    )


def with_lag(rows: DataFrame, series: Series, **source_columns: str) -> DataFrame:
    """Add values from the previous row in the series, given as ``new_name="source column"``."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.lag(source).over(window) for name, source in source_columns.items()
        }

    return with_bounded_window(rows, series, build_lag_columns, before=1)


def _running_aggregate_columns(
    aggregates: Aggregates, key: Sequence[str], *order: Column
) -> dict[str, Column]:
    window = (
        Window.partitionBy(*key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {
        name: agg_fn(F.col(name)).over(window)
        for name, (agg_fn, _) in aggregates.items()
    }


def with_running_aggregates(
    rows: DataFrame,
    series: Series,
    earlier: Aggregates,
    later: Aggregates | None = None,
) -> DataFrame:
    """Add aggregates over all ``earlier`` and all ``later`` rows of the series; null if none exist.

    Each block gets one carryover row with the aggregates of the preceding and following blocks.
    """
    later = later or {}
    aggregates = {**earlier, **later}
    block_key = [*series.key, BLOCK]
    input_columns = {name: expr for name, (_, expr) in aggregates.items()}
    rows = series.with_blocks(rows).withColumns(
        {**input_columns, _IS_CARRYOVER: F.lit(False)}
    )

    def build_running_columns(
        key: Sequence[str], order: Sequence[str], *sort_prefix: Column
    ) -> dict[str, Column]:
        earlier_columns = _running_aggregate_columns(
            earlier, key, *sort_prefix, *map(F.asc, order)
        )
        return earlier_columns | _running_aggregate_columns(
            later, key, *sort_prefix, *map(F.desc, order)
        )

    if series.most_cuts:
        agg_exprs = [
            agg_fn(F.col(name)).alias(name) for name, (agg_fn, _) in aggregates.items()
        ]
        block_totals = (
            rows.filter(F.isnotnull(BLOCK)).groupBy(*block_key).agg(*agg_exprs)
        )
        rows = _union_carryover_rows(
            rows, block_totals.withColumns(build_running_columns(series.key, [BLOCK]))
        )
        result = rows.withColumns(
            build_running_columns(block_key, series.order, F.desc(_IS_CARRYOVER))
        )
    else:
        # Even a constant sort key would make Spark re-sort rows that are already sorted.
        result = rows.withColumns(build_running_columns(series.key, series.order))
    return result.filter(~F.col(_IS_CARRYOVER)).drop(BLOCK, _IS_CARRYOVER)


def as_of_join(
    rows: DataFrame,
    time_col: str,
    entries: DataFrame,
    entry_columns: Sequence[str],
    *,
    key: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Add an ``entry`` struct to each row: the latest entry for its key at or before ``time_col``.

    ``entry_columns`` must start with the entry timestamp; entries are ordered by all these columns.
    Rows with a null key, a null time or no match get null. Any number of rows may share a key and
    timestamp; ``spread_by`` names columns on both sides that are hashed into a salt to split them.
    """

    def build_sort_columns(timestamp_col: str, is_left: bool) -> list[Column]:
        salt = F.xxhash64(*spread_by).alias("_spread")
        return [
            F.col(timestamp_col).alias("_time"),
            F.lit(is_left).alias("_asks"),
            salt,
        ]

    entry_time_col = entry_columns[0]
    order = ["_time", "_asks", "_spread"]
    right = entries.dropna(subset=[*key, entry_time_col]).select(
        *key,
        F.struct(*entry_columns).alias("entry"),
        *build_sort_columns(entry_time_col, is_left=False),
    )
    timeline = rows.select(
        "*", *build_sort_columns(time_col, is_left=True)
    ).unionByName(right, True)
    filled = with_running_aggregates(
        timeline, Series(timeline, key, order), {"entry": (F.max, F.col("entry"))}
    )
    return filled.filter("_asks").drop(*order)
