"""Hash sharding over a fixed number of virtual slots.

A record's key always hashes to the same slot. A small, versioned map assigns slots to shards, so
rebalancing or changing the shard count updates a few map entries and moves only the records in
those slots.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinmill.sources.tables import Table

# A map has one row per slot, so this bounds the data collected to the driver and broadcast.
MAX_SLOTS = 1 << 18
RECORD_OVERHEAD_BYTES = 16
_UNASSIGNED = -1


class SlotMapStore:
    """A versioned slot-to-shard map, stored as a table of ``(version, virtual_slot, shard)``."""

    def __init__(self, spark: SparkSession, path: str, n_slots: int = 8192):
        if not 0 < n_slots <= MAX_SLOTS:
            raise ValueError(f"n_slots must be between 1 and {MAX_SLOTS}")
        self.n_slots = n_slots
        self._table = Table(spark, path)

    def latest_version(self) -> int:
        """Return the latest version number (starting at 1), or 0 if no map exists yet."""
        return (
            self._table.read().agg(F.max("version")).first()[0]
            if self._table.exists()
            else 0
        )

    def load(self, version: int) -> np.ndarray:
        """Load the shard assignment of every slot for ``version``."""
        if version == 0:
            return np.full(self.n_slots, _UNASSIGNED)
        entries = self._entries(version).toArrow().sort_by("virtual_slot")
        if len(entries) != self.n_slots:
            raise ValueError(
                f"version {version} has {len(entries)} slots, not {self.n_slots}"
            )
        return entries["shard"].to_numpy()

    def update(self, slot_bytes: np.ndarray, n_shards: int) -> tuple[int, np.ndarray]:
        """Rebalance the latest map and return its version and shard assignments.

        A new version is written only if an assignment changed.
        """
        version = self.latest_version()
        previous_shards = self.load(version)
        shards = rebalance(previous_shards, slot_bytes, n_shards)
        if not np.array_equal(shards, previous_shards):
            version += 1
            entries = _create_slot_df(
                self._table.spark, shard=shards, n_bytes=slot_bytes
            )
            self._table.append(
                entries.withColumn("version", F.lit(version)).coalesce(1)
            )
        return version, shards

    def moves(self, old_version: int, new_version: int) -> DataFrame:
        """Return the slots reassigned between two versions; only these need to be copied."""
        old_map = self._entries(old_version).select(
            "virtual_slot", F.col("shard").alias("old_shard")
        )
        changed = (
            self._entries(new_version)
            .join(old_map, "virtual_slot")
            .filter("shard != old_shard")
        )
        return changed.select("virtual_slot", "old_shard", "shard", "n_bytes")

    def _entries(self, version: int) -> DataFrame:
        return self._table.read().filter(F.col("version") == version)


def record_size() -> Column:
    """Return a record's size in bytes: its text length (0 if null) plus a fixed overhead."""
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
        + RECORD_OVERHEAD_BYTES
    )


def shard_records(
    records: DataFrame,
    map_store: SlotMapStore,
    n_shards: int,
    key: Sequence[str] = ("doc_id",),
    size: Column | None = None,
) -> DataFrame:
    """Assign records to shards balanced by ``size``, which defaults to `record_size`.

    Computes slot sizes, updates ``map_store``, and adds ``virtual_slot``, ``shard``,
    ``map_version`` and ``position`` (a contiguous, zero-based index within the shard). Existing
    columns with those names are replaced.

    Only the key is hashed, so duplicate texts are distributed like any other rows. Rows with equal
    keys, including nulls, share a slot and get consecutive positions in ascending size order.
    Records larger than the target shard size are not split. Empty input returns no rows and
    produces a map with slots assigned round-robin.
    """
    size = record_size() if size is None else size
    slot = F.pmod(F.xxhash64(*key), map_store.n_slots).cast("int").alias("virtual_slot")
    payload = records.drop("virtual_slot", "shard", "map_version", "position")
    slotted = records.select(
        F.struct(payload["*"]).alias("record"),
        F.struct(*key).alias("key"),
        size.alias("size"),
        slot,
    )
    slot_rows, slot_bytes = _compute_slot_stats(slotted, map_store.n_slots)
    version, shards = map_store.update(slot_bytes, n_shards)
    slot_map = _create_slot_df(
        records.sparkSession,
        shard=shards,
        first=_compute_slot_offsets(shards, slot_rows),
    )
    index_in_slot = (
        F.row_number().over(Window.partitionBy("virtual_slot").orderBy("key", "size"))
        - 1
    )
    return slotted.join(F.broadcast(slot_map), "virtual_slot").select(
        "record.*",
        "virtual_slot",
        "shard",
        F.lit(version).alias("map_version"),
        (F.col("first") + index_in_slot).alias("position"),
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write ``shard=N/virtual_slot=M`` partitions, so reassigning a slot is one directory move."""
    sharded.write.partitionBy("shard", "virtual_slot").parquet(folder)


def rebalance(
    shards: np.ndarray, slot_bytes: np.ndarray, n_shards: int, tolerance: float = 0.01
) -> np.ndarray:
    """Reassign slots until shard loads are within ``tolerance`` or no move reduces the skew.

    Slots without a valid shard are assigned to the least-loaded shard, largest first. Slots are
    then moved one at a time from overloaded shards to the least-loaded one.
    """
    if not 0 < n_shards <= len(shards):
        raise ValueError(f"n_shards must be between 1 and the {len(shards)} slots")
    unassigned = (shards == _UNASSIGNED) | (shards >= n_shards)
    # Assign empty slots round-robin so that future records are distributed evenly.
    shards = np.where(unassigned, np.arange(len(shards)) % n_shards, shards).astype(
        np.int32
    )
    loads = np.bincount(shards[~unassigned], slot_bytes[~unassigned], n_shards)
    load_heap = sorted(zip(loads, range(n_shards)))
    for slot in sorted(
        np.flatnonzero(unassigned & (slot_bytes > 0)), key=lambda s: -slot_bytes[s]
    ):
        load, shards[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + slot_bytes[slot], shards[slot]))
    while move := _find_best_move(shards, slot_bytes, n_shards, tolerance):
        slot, target_shard = move
        shards[slot] = target_shard
    return shards


def _find_best_move(
    shards: np.ndarray, slot_bytes: np.ndarray, n_shards: int, tolerance: float
) -> tuple[int, int] | None:
    """Return the best ``(slot, target_shard)`` move, or None if there is no useful move.

    The target is the least-loaded shard. The slot comes from the most overloaded shard that has a
    candidate, and is the one whose size is closest to half the load gap.
    """
    loads = np.bincount(shards, slot_bytes, n_shards)
    gaps = loads[shards] - loads.min()
    is_overloaded = gaps > tolerance * loads.mean()
    candidates = np.flatnonzero(is_overloaded & (slot_bytes > 0) & (slot_bytes < gaps))
    if not len(candidates):
        return None
    max_gap_slots = candidates[gaps[candidates] == gaps[candidates].max()]
    return (
        max_gap_slots[
            np.abs(2 * slot_bytes[max_gap_slots] - gaps[max_gap_slots]).argmin()
        ],
        loads.argmin(),
    )


def _compute_slot_stats(slotted: DataFrame, n_slots: int) -> np.ndarray:
    """Compute the row count and total bytes of each slot."""
    stats = (
        slotted.groupBy("virtual_slot")
        .agg(F.count("*"), F.sum("size"))
        .fillna(0)
        .toArrow()
    )
    slots, *metrics = (column.to_numpy() for column in stats.columns)
    totals = np.zeros((2, n_slots), np.int64)
    totals[:, slots] = metrics
    return totals


def _compute_slot_offsets(shards: np.ndarray, slot_rows: np.ndarray) -> np.ndarray:
    """Compute each slot's starting row offset within its shard."""
    offsets = np.empty_like(slot_rows)
    shard_rows = np.zeros(shards.max() + 1, np.int64)
    for slot, shard in enumerate(shards):
        offsets[slot] = shard_rows[shard]
        shard_rows[shard] += slot_rows[slot]
    return offsets


def _create_slot_df(
    spark: SparkSession, shard: np.ndarray, **extra_cols: np.ndarray
) -> DataFrame:
    slots = np.arange(len(shard), dtype=np.int32)
    return spark.createDataFrame(
        pa.table({"virtual_slot": slots, "shard": shard, **extra_cols})
    )
