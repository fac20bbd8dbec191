"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Documents are hash-partitioned into pools of a few megabytes. A single task encodes and packs each
pool, so text is shuffled once and token ids are never shuffled. A pool yields over a thousand
sequences, and only the last one can be significantly underfilled.
"""

from bisect import bisect_right, insort
from collections import Counter, deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinmill.llm.arrays import lengths_to_offsets, concat_ranges, to_binary
from coinmill.llm.corpus import assign_blocks
from coinmill.llm.encoding import Encoder

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " ids binary"
)

Piece = tuple[int, int]
"""The ``(position, length)`` of a contiguous span of token ids within a pool."""


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = 1024,
    end_id: int = 0,
    max_padding: int = 8,
    pool_bytes: int = 4 << 20,
) -> DataFrame:
    """Split documents into pieces and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: its ``start`` and ``length`` within a document of ``doc_tokens``
    tokens, its assigned ``sequence_id`` and ``offset``, and its ``ids`` as little-endian 32-bit
    integers. A document is split only if it exceeds ``capacity``, or to fill a sequence that no
    combination of whole pieces brings within ``max_padding`` of capacity.

    Duplicate rows and rows with a null id are packed too; null or empty text encodes to ``end_id``.
    Length ties are broken by ``doc_id``, so the result does not depend on partitioning.
    Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1 or max_padding < 0:
        raise ValueError("capacity must be positive, and max_padding not negative")
    texts, n_pools = assign_blocks(docs, pool_bytes)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ids, doc_offsets = encoder.encode(pool["text"], end_id)
        sequences = list(fill_sequences(doc_offsets.tolist(), capacity, max_padding))
        positions, lengths = np.array(
            [piece for pieces in sequences for piece in pieces]
        ).T
        n_pieces = np.array([len(pieces) for pieces in sequences])
        seq_indices = np.repeat(np.arange(len(sequences)), n_pieces)
        piece_offsets = lengths_to_offsets(lengths)
        doc_indices = np.searchsorted(doc_offsets, positions, "right") - 1
        return pa.table(
            {
                "doc_id": pool["doc_id"].take(doc_indices),
                "start": positions - doc_offsets[doc_indices],
                "length": lengths,
                "doc_tokens": np.diff(doc_offsets)[doc_indices],
                "sequence_id": seq_indices * n_pools + pool["block"][0].as_py(),
                "offset": piece_offsets[:-1]
                - piece_offsets[lengths_to_offsets(n_pieces)[seq_indices]],
                "ids": to_binary(ids[concat_ranges(positions, lengths)], piece_offsets),
            }
        )

    return texts.groupBy("block").applyInArrow(pack_pool, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Aggregate pieces into one row per sequence: padded ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(token_ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little"))).alias(
                "ids"
            ),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def fill_sequences(
    offsets: list[int], capacity: int, max_padding: int
) -> Iterator[list[Piece]]:
    """Pack the documents delimited by ``offsets`` into sequences.

    Each sequence starts with the longest pending piece, followed by the subset of pieces that best
    fills the remaining capacity.
    """
    pending = _PendingPieces()
    for start, end in zip(offsets, offsets[1:]):
        remainder = (end - start) % capacity
        yield from (
            [(position, capacity)]
            for position in range(start, end - remainder, capacity)
        )
        if remainder:
            pending.add(end - remainder, remainder)
    while pending.lengths:
        pieces = [pending.take(pending.lengths[-1])]
        available = capacity - pieces[0][1]
        pieces += map(
            pending.take,
            solve_subset_sum(pending.counts(available), available).elements(),
        )
        slack = capacity - sum(length for _, length in pieces)
        if slack > max_padding and pending.lengths:
            position, length = pending.take(pending.lengths[-1])
            pieces.append((position, slack))
            pending.add(position + slack, length - slack)
        yield pieces


def solve_subset_sum(counts: Iterable[tuple[int, int]], target: int) -> Counter:
    """Return how many of each length to use for the largest sum that does not exceed ``target``.

    ``counts`` holds the available ``(length, count)`` pairs. Reachable sums are tracked in a
    bitset, where bit ``n`` marks a sum of ``n``. Equal lengths are added in batches of 1, 2, 4 and
    so on (binary splitting). The search stops at the first exact fit, so earlier lengths are
    preferred.
    """
    reachable, target_mask = 1, (2 << target) - 1
    steps = []
    for length, count in counts:
        remaining = min(count, target // length)
        batch_size = 1
        while remaining:
            batch_size = min(batch_size, remaining)
            steps.append((reachable, length, batch_size))
            reachable |= (reachable << length * batch_size) & target_mask
            remaining = remaining - batch_size
            batch_size = 2 * batch_size
        if reachable >> target:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for prev_reachable, length, batch_size in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += batch_size
            total -= length * batch_size
    return selected


class _PendingPieces:
    """Pieces not yet assigned to a sequence, with their distinct ``lengths`` in ascending order."""

    def __init__(self) -> None:
        self.lengths: list[int] = []
        self._positions: dict[int, deque[int]] = {}

    def add(self, position: int, length: int) -> None:
        if length not in self._positions:
            self._positions[length] = deque()
            insort(self.lengths, length)
        self._positions[length].append(position)

    def take(self, length: int) -> Piece:
        position = self._positions[length].popleft()
        if not self._positions[length]:
            del (
                self._positions[length],
                self.lengths[bisect_right(self.lengths, length) - 1],
            )
        return position, length

    def counts(self, max_length: int) -> Iterator[tuple[int, int]]:
        """Return ``(length, count)`` pairs for lengths up to ``max_length``.

        The longest come first, which saves short pieces for the final gaps.
        """
        eligible_lengths = self.lengths[: bisect_right(self.lengths, max_length)]
        return (
            (length, len(self._positions[length]))
            for length in reversed(eligible_lengths)
        )
