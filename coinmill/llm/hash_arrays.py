"""A read-only map from hashes to rows of counts, stored as sorted arrays in memory-mapped files.

Entries are sharded by hash modulo the shard count. Rows are dictionary-encoded per shard, since
counts have low cardinality. Each 8-byte entry holds the high bits of the hash, with the row's
dictionary code in the low bits. With a million entries per shard, about one lookup in ten billion
collides with another hash's entry.
"""

from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from coinmill.llm.arrays import distinct, mix64, narrowed, run_offsets, stable_argsort
from coinmill.llm.shared_files import create, open_arrow
from coinmill.llm.words import hash_sequences

# Memory-mapped file limit per map and task; operating systems allow about 65,000 in total.
_MAX_MAPPED_FILES = 4096


def hash_to_shard(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard id for each hash."""
    return (hashes % np.uint64(n_shards)).view(np.int64)


def write_shard(
    folder: str, shard: int, hashes: np.ndarray, columns: Sequence[np.ndarray]
) -> None:
    """Write one shard's distinct ``hashes`` and their values from ``columns``."""
    unique_rows, codes = distinct(hash_sequences([mix64(column) for column in columns]))
    values = np.zeros((len(columns), len(unique_rows)), np.int64)
    for dictionary, column in zip(values, columns):
        dictionary[codes] = column
    entries = np.sort(hashes & ~_code_mask(values) | codes.view(np.uint64))
    arrays = {"entries": entries} | {
        f"column_{i}": narrowed(col) for i, col in enumerate(values)
    }
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(a)], a)
            for name, a in arrays.items()
        }
    )
    with create(_file(folder, shard)) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write(batch)


class HashArrays:
    """Reader for the ``n_shards`` shard files in a folder, each memory-mapped on first access."""

    def __init__(self, folder: str, n_shards: int):
        self._n_shards = n_shards
        self._shard = lru_cache(_MAX_MAPPED_FILES)(
            lambda shard: _mmap_shard(folder, shard)
        )

    def columns(self, shard: int) -> list[np.ndarray]:
        """Return the decoded value columns for all entries in a shard."""
        entries, *values = self._shard(shard)
        return [column[entries & _code_mask(values)] for column in values]

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return the values for ``hashes``, one array per column, with zeros for missing hashes."""
        shards = hash_to_shard(hashes, self._n_shards)
        # Sort the lookups so each shard is searched once, from start to end.
        order = stable_argsort(shards.view(np.uint64) << 16 | hashes >> 48)
        hashes, shards = hashes[order], shards[order]
        result = np.zeros((len(self._shard(0)) - 1, len(hashes)), np.int64)
        for start, end in pairwise(run_offsets(shards)):
            entries, *values = self._shard(int(shards[start]))
            if not len(entries):
                continue
            keys = hashes[start:end] & ~_code_mask(values)
            codes = entries.take(np.searchsorted(entries, keys), mode="clip") ^ keys
            hits = np.flatnonzero(codes <= _code_mask(values))
            indices = order[start + hits]
            codes = codes[hits].view(np.int64)
            for result_column, column in zip(result, values):
                result_column[indices] = column[codes]
        return result


def _file(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:06d}.arrow"


def _mmap_shard(folder: str, shard: int) -> list[np.ndarray]:
    return [
        array.values.to_numpy()
        for array in open_arrow(_file(folder, shard)).get_batch(0)
    ]


def _code_mask(values: Sequence[np.ndarray]) -> np.uint64:
    return np.uint64((1 << len(values[0]).bit_length()) - 1)
