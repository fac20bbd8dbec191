"""Jaccard similarity self-join over one tile of sets, using a prefix tree.

Each set, sorted in the global shingle order, is a path in a compressed trie. All sets probe the
trie in a single traversal, so the overlap with a common prefix is computed once and reused for
every set below it. A probe is pruned from a subtree as soon as either side has too few shingles
remaining to reach the required overlap.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np

from coinmill.llm.arrays import (
    distinct,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
)


class PrefixTree:
    """A compressed trie of sets, built from their ordered ``shingles`` and their ``sizes``.

    A size may include shingles that are unique to the set and omitted from ``shingles``.
    """

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray, sizes: np.ndarray):
        paths = _build_shared_paths(shingles, offsets)
        self._order = np.array(
            sorted(range(len(paths)), key=lambda i: _encode_path(paths[i]))
        )
        self._paths = [paths[i] for i in self._order]
        self._sizes = sizes[self._order]
        self._lengths = np.array([len(path) for path in self._paths])
        self._forks = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(self._paths)], int
        )

        self._offsets = lengths_to_offsets(self._lengths)
        set_indices = offsets_to_row_indices(self._offsets)
        ranks = np.concatenate(self._paths)
        self._entries = set_indices << 32 | ranks
        self._bits = np.zeros((ranks.max(initial=0) // 64 + 1, len(paths)), np.uint64)
        np.bitwise_or.at(self._bits, (ranks // 64, set_indices), _rank_bitmask(ranks))

    def unite(self, labels: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return the minimum label in each set's connected component.

        Sets are connected if their similarity meets ``threshold`` or their ``labels`` are equal.
        """
        labels = labels[self._order]
        for set_index, matches in self._links(labels, threshold):
            linked_labels = np.append(labels[matches], labels[set_index])
            labels[np.isin(labels, linked_labels)] = linked_labels.min()
        return labels[np.argsort(self._order)]

    def _links(
        self, labels: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set's index with the later, similar sets whose label currently differs.

        A trie node is a range of sorted paths that share a prefix of ``depth`` shingles.
        """
        numerator, denominator = threshold.as_integer_ratio()
        all_indices = np.arange(len(self._paths))
        stack = [
            (
                0,
                len(all_indices),
                0,
                all_indices,
                np.zeros_like(all_indices),
                self._lengths,
            )
        ]
        while stack:
            start, end, depth, probes, overlaps, remaining = stack.pop()
            # Jaccard >= t if and only if overlap * (1 + t) >= t * (sum of the two sizes).
            required = numerator * (self._sizes[probes] + self._sizes[start:end].min())
            max_overlaps = overlaps + np.minimum(
                remaining, self._lengths[start:end].max() - depth
            )
            active = (max_overlaps * (numerator + denominator) >= required) & (
                probes > start
            )
            if (labels[start:end] == labels[start]).all():
                active &= labels[probes] != labels[start]
            if not active.any():
                continue
            probes, overlaps, remaining = (
                probes[active],
                overlaps[active],
                remaining[active],
            )

            lcp_lengths = self._forks[start : end - 1]
            next_depth = lcp_lengths.min(initial=self._lengths[start])
            if len(edge := self._paths[start][depth:next_depth]):
                overlaps = overlaps + self._count_members(edge, probes)
                remaining = (
                    self._count_after(edge[-1], probes) if len(lcp_lengths) else None
                )
            if len(lcp_lengths):
                bounds = [
                    start,
                    *(start + 1 + np.flatnonzero(lcp_lengths == next_depth)),
                    end,
                ]
                children = [
                    (*child, next_depth, probes, overlaps, remaining)
                    for child in pairwise(bounds)
                ]
                stack += reversed(children)
            elif (
                is_similar := overlaps * (numerator + denominator) >= required[active]
            ).any():
                yield start, probes[is_similar]

    def _count_members(self, edge: np.ndarray, probes: np.ndarray) -> np.ndarray:
        """Count the shingles each probe shares with ``edge``, using 64-bit popcounts."""
        word_indices = edge // 64
        run_starts = run_offsets(word_indices)[:-1]
        masks = np.bitwise_or.reduceat(_rank_bitmask(edge), run_starts)
        intersection = (
            self._bits[word_indices[run_starts, None], probes] & masks[:, None]
        )
        return np.bitwise_count(intersection).sum(axis=0, dtype=np.int64)

    def _count_after(self, rank: int, probes: np.ndarray) -> np.ndarray:
        suffix_starts = np.searchsorted(self._entries, probes << 32 | rank, "right")
        return self._offsets[probes + 1] - suffix_starts


def _build_shared_paths(shingles: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Convert each set to shingle ranks, dropping shingles that no other set in the tile has."""
    _, inverse = distinct(shingles)
    is_shared = np.bincount(inverse) > 1
    keep_mask = is_shared[inverse]
    ranks = (np.cumsum(is_shared) - 1)[inverse[keep_mask]]
    return np.split(ranks, lengths_to_offsets(keep_mask)[offsets[1:-1]])


def _encode_path(path: np.ndarray) -> bytes:
    return path.astype(">u4").tobytes()


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())


def _rank_bitmask(ranks: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (ranks % 64).astype(np.uint64)
