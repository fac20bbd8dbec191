"""A Bloom filter for pruning hashes that cannot match before a join."""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Caps the filter at 32 MiB. Beyond this, more hashes only raise the false positive rate.
_MAX_CELLS = 1 << 22
# Bit offsets within a hash: three 6-bit fields that select the bits to set, then the cell index.
_BIT_FIELDS, _CELL_FIELD = (0, 6, 12), 18


class BloomFilter:
    """A blocked Bloom filter of bounded size, aggregated by Spark and probed with NumPy."""

    def __init__(self, rows: DataFrame, hash_col: str):
        n_cells = min(1 << (4 * rows.count()).bit_length(), _MAX_CELLS)
        cell_index = F.shiftrightunsigned(hash_col, _CELL_FIELD).bitwiseAND(n_cells - 1)
        bit_masks = (
            F.expr(f"shiftleft(1L, int(({hash_col} >>> {shift}) & 63))")
            for shift in _BIT_FIELDS
        )
        nonzero_cells = (
            rows.groupBy(cell_index)
            .agg(F.bit_or(reduce(Column.bitwiseOR, bit_masks)))
            .toArrow()
        )
        cells = np.zeros(n_cells, np.int64)
        cells[nonzero_cells[0].to_numpy()] = nonzero_cells[1].to_numpy()
        self._cells = rows.sparkSession.sparkContext.broadcast(cells.view(np.uint64))

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership, with occasional false positives but no false negatives."""
        cells = self._cells.value
        probed_cells = cells[
            ((hashes >> _CELL_FIELD) & (len(cells) - 1)).view(np.int64)
        ]
        bits = (probed_cells >> ((hashes >> shift) & 63) for shift in _BIT_FIELDS)
        return (reduce(np.bitwise_and, bits) & 1).astype(bool)
