"""Incremental deduplication against a large table; cost scales with the batch, not the table."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, Row
from pyspark.sql import functions as F

from coinmill.functions.times import period_index, utc_day
from coinmill.operators.joins import Lookup
from coinmill.runtime import materialize
from coinmill.schemas import POSITION_COLUMNS
from coinmill.sources.tables import PARTITION_COLUMN, Table

OFFSET_BAND_BITS = 24

# Maps integer or timestamp columns to expressions that put nearby values in the same band.
Bands = Mapping[str, Column]


def day_bands(time_col: str) -> Bands:
    """Return bands that group ``time_col`` by UTC day."""
    return {time_col: utc_day(time_col)}


def with_day_partition(df: DataFrame, time_col: str) -> DataFrame:
    """Add `PARTITION_COLUMN` as the UTC day index of ``time_col``, which must be non-null."""
    return df.withColumn(PARTITION_COLUMN, period_index(time_col, hours=24).cast("int"))


def collect_partitions(df: DataFrame) -> list[int]:
    """Collect the distinct partition values. These are days or buckets, so the list stays small."""
    return df.agg(F.collect_set(PARTITION_COLUMN)).first()[0]


def build_range_filter(df: DataFrame, bands: Bands, limit: int = 64) -> Column:
    """Build a predicate of at most ``limit`` ranges covering ``df``, for Parquet data skipping.

    Each combination of ``bands`` gets its own range, so a few outliers do not force a full scan.
    If there are too many ranges, adjacent ones are merged. Nulls never match.
    """
    time_cols = {name for name, dtype in df.dtypes if dtype == "timestamp"}

    def merge_ranges(grouped: GroupedData) -> DataFrame:
        bounds = {
            name: (F.min(F.col(name)[0]), F.max(F.col(name)[1])) for name in bands
        }
        return grouped.agg(*[F.array(*bounds[name]).alias(name) for name in bands])

    def to_range(name: str) -> Column:
        return F.array_repeat(
            F.unix_micros(name) if name in time_cols else F.col(name), 2
        ).alias(name)

    def in_range(name: str, row: Row) -> Column:
        bounds = map(F.lit, row[name])
        return F.col(name).between(
            *(map(F.timestamp_micros, bounds) if name in time_cols else bounds)
        )

    band_hash = F.xxhash64(*bands.values()).alias("_cell")
    band_ranges = merge_ranges(
        df.dropna(subset=list(bands))
        .select(band_hash, *map(to_range, bands))
        .groupBy(1)
    )
    if len(ranges := band_ranges.take(limit + 1)) > limit:
        ranges = merge_ranges(
            band_ranges.repartitionByRange(limit, *bands).groupBy(
                F.spark_partition_id()
            )
        )
        ranges = ranges.take(limit)
    predicates = (
        reduce(operator.and_, [in_range(name, row) for name in bands]) for row in ranges
    )
    return reduce(operator.or_, predicates, F.lit(False))


def filter_new_rows(
    df: DataFrame, table: Table, key: Sequence[str], bands: Bands | None = None
) -> DataFrame:
    """Deduplicate ``df`` by ``key`` and drop keys already in the table, using null-safe equality.

    ``df`` is evaluated once. If it has `PARTITION_COLUMN`, which must be determined by the key,
    only the matching table partitions are read. Passing ``bands`` over non-null key columns further
    limits the scan to the value ranges present in ``df``.
    """
    deduplicated = df.dropDuplicates(list(key))
    if not table.exists():
        return deduplicated
    deduplicated = materialize(deduplicated)
    stored = table.read(
        collect_partitions(deduplicated) if PARTITION_COLUMN in df.columns else None
    )
    pruned = stored.filter(
        build_range_filter(deduplicated, bands) if bands else F.lit(True)
    )
    stored_keys = pruned.select(*[F.col(name).alias(f"_stored_{name}") for name in key])
    join_condition = [F.col(name).eqNullSafe(F.col(f"_stored_{name}")) for name in key]
    return deduplicated.join(stored_keys, join_condition, "left_anti")


def offset_bands() -> Bands:
    """Return bands that group messages by topic partition and offset range."""
    return {
        "msg_partition": F.col("msg_partition"),
        "msg_offset": F.shiftright("msg_offset", OFFSET_BAND_BITS),
    }


def unseen(messages: DataFrame, table: Table) -> DataFrame:
    """Return messages whose position is not yet in the table, deduplicating redeliveries.

    Only positions are compared, so the check does not shuffle the payloads of stored messages.
    """
    key = list(POSITION_COLUMNS)
    if not table.exists():
        return messages.dropDuplicates(key)
    positions = messages.select(
        *[name for name in messages.columns if name in (*key, PARTITION_COLUMN)]
    )
    new_positions = Lookup(
        filter_new_rows(positions, table, key, offset_bands()).drop(PARTITION_COLUMN),
        key,
    )
    if new_positions.is_small:
        return new_positions.join_to(
            messages, spread_by=key, how="left_semi"
        ).dropDuplicates(key)
    candidates = messages.filter(build_range_filter(new_positions.rows, offset_bands()))
    return candidates.dropDuplicates(key).join(new_positions.rows, key, "left_semi")
