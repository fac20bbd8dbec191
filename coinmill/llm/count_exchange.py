"""Aggregate counts by key, shuffling compressed blocks instead of rows.

A corpus has about as many distinct trigrams as words. Shuffled as Spark rows, they would be several
times the size of the text; with byte-plane splitting and columnar compression, each takes 5 bytes.

Blocks stay large at any scale because each task sends to at most ``max_fan_out`` destinations. With
more shards than that, counts are routed over several hops. Each hop resolves one digit of the shard
id and re-aggregates by key, so frequent keys do not cause skew.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from coinmill.llm.arrays import (
    mix64,
    narrowed,
    lengths_to_offsets,
    run_offsets,
    stable_argsort,
)
from coinmill.llm.hash_arrays import hash_to_shard
from coinmill.llm.words import hash_sequences

_BLOCK_SCHEMA = pa.schema(
    {
        "address": pa.int64(),
        "n_rows": pa.int64(),
        "planes": pa.list_(pa.list_(pa.binary())),
    }
)


@dataclass
class Counts:
    """Columns of non-negative integers: ``keys`` to group by and ``values`` to sum."""

    keys: list[np.ndarray]
    values: list[np.ndarray]

    def hashes(self) -> np.ndarray:
        """Return the hash of each row's key."""
        return hash_keys(self.keys)

    def summed(self) -> "Counts":
        """Sum the values by key, returning one row per key."""
        hashes = self.hashes()
        order = stable_argsort(hashes)
        starts = run_offsets(hashes[order])[:-1]
        sums = (
            np.add.reduceat(column[order], starts, dtype=np.uint64)
            for column in self.values
        )
        return Counts(
            [column[order[starts]] for column in self.keys], list(map(narrowed, sums))
        )


def hash_keys(keys: list[np.ndarray]) -> np.ndarray:
    """Return one hash per row of the key columns."""
    return hash_sequences([mix64(column) for column in keys])


class CountExchange:
    """Hash-partitions counts by key across at least ``min_shards`` shards."""

    def __init__(self, min_shards: int, max_fan_out: int = 256):
        self._hops = max(math.ceil(math.log(min_shards, max_fan_out)), 1)
        self._fan_out = math.ceil(min_shards ** (1 / self._hops))
        self.n_shards = self._fan_out**self._hops

    def send(
        self,
        df: DataFrame,
        count_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[Counts]],
    ) -> DataFrame:
        """Apply ``count_fn`` to each partition of ``df`` and encode the counts as blocks."""

        def send_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            source = TaskContext.get().partitionId() * self._fan_out % self.n_shards
            return (
                self._blocks(counts.summed(), source, hop=0)
                for counts in count_fn(batches)
            )

        return df.mapInArrow(send_partition, from_arrow_schema(_BLOCK_SCHEMA))

    def receive(
        self,
        blocks: DataFrame,
        shape: tuple[int, int],
        finalize: Callable[[int, Counts], list[Counts]],
    ) -> DataFrame:
        """Call ``finalize`` with each shard's id and totals, and encode its output as new blocks.

        ``shape`` is the number of key columns and the number of value columns.
        """

        def make_reducer(hop: int) -> Callable[[pa.Table], pa.Table]:
            def reduce_blocks(received: pa.Table) -> pa.Table:
                address = received["address"][0].as_py()
                totals = _unpack(received.drop_null(), *shape).summed()
                if hop < self._hops:
                    batches = [self._blocks(totals, address, hop)]
                else:
                    batches = [
                        self._blocks(c.summed(), address, 0)
                        for c in finalize(address, totals)
                    ]
                return pa.Table.from_batches(batches, _BLOCK_SCHEMA)

            return reduce_blocks

        all_shards = blocks.sparkSession.range(self.n_shards).toDF("address")
        for hop in range(1, self._hops + 1):
            grouped = blocks.unionByName(all_shards, allowMissingColumns=True).groupBy(
                "address"
            )
            blocks = grouped.applyInArrow(
                make_reducer(hop), from_arrow_schema(_BLOCK_SCHEMA)
            )
        return blocks

    def _blocks(self, counts: Counts, source: int, hop: int) -> pa.RecordBatch:
        modulus = self._fan_out ** (hop + 1)
        addresses = (
            source
            - source % modulus
            + hash_to_shard(counts.hashes(), self.n_shards) % modulus
        )
        order = stable_argsort(
            addresses << 32 | counts.keys[0].astype(np.int64) & 0xFFFFFFFF
        )
        offsets = run_offsets(addresses[order])
        first, *others = (column[order] for column in counts.keys + counts.values)
        # Sorting and delta encoding shrink the first column to a quarter the size of the others.
        deltas = np.diff(first.astype(np.uint64), prepend=np.uint64(0))
        deltas[offsets[:-1]] = first[offsets[:-1]]
        columns = [_split_byte_planes(column) for column in (deltas, *others)]
        compress = zstandard.ZstdCompressor(level=1).compress
        planes = [
            [[compress(plane[start:end]) for plane in column] for column in columns]
            for start, end in pairwise(offsets.tolist())
        ]
        blocks = [addresses[order[offsets[:-1]]], np.diff(offsets), planes]
        return pa.record_batch(blocks, schema=_BLOCK_SCHEMA)


def _split_byte_planes(column: np.ndarray) -> list[np.ndarray]:
    """Split a column into as many byte planes as its maximum needs, least significant first."""
    n_bits = int(column.max(initial=0)).bit_length()
    return [(column >> shift).astype(np.uint8) for shift in range(0, n_bits, 8)]


def _unpack(blocks: pa.Table, n_keys: int, n_values: int) -> Counts:
    decompress = zstandard.ZstdDecompressor().decompress
    offsets = lengths_to_offsets(blocks["n_rows"].to_numpy()).tolist()
    planes = blocks["planes"].to_pylist()
    columns = []
    for col_idx in range(n_keys + n_values):
        n_bytes = max((len(block[col_idx]) for block in planes), default=0)
        column = np.zeros(offsets[-1], np.min_scalar_type((1 << 8 * n_bytes) - 1))
        byte_view = column.view(np.uint8).reshape(-1, column.itemsize)
        for block, (start, end) in zip(planes, pairwise(offsets)):
            for byte_idx, plane in enumerate(block[col_idx]):
                byte_view[start:end, byte_idx] = np.frombuffer(
                    decompress(plane), np.uint8
                )
        columns.append(column)
    decoded = [
        np.cumsum(deltas, dtype=np.uint64)
        for deltas in np.split(columns[0], offsets[1:-1])
    ]
    columns[0] = narrowed(np.concatenate(decoded))
    return Counts(columns[:n_keys], columns[n_keys:])
