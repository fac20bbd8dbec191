"""Vectorized tokenization of texts into 64-bit word hashes, with no Python object per word."""

import string
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coinmill.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_SPACE_BYTE = 0x20
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lowercases ASCII letters and maps separators to spaces."""
    separators = set(separators)
    return bytes(
        _SPACE_BYTE if byte in separators else byte for byte in range(256)
    ).lower()


BY_WHITESPACE = _build_translation_table(string.whitespace.encode())
BY_PUNCTUATION = _build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


class Words:
    """A tokenized text column: a flat array of word ``hashes``, with ``offsets`` marking text boundaries."""

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        translation_table: bytes = BY_WHITESPACE,
    ):
        padded_texts = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        raw_bytes, text_offsets = from_binary(padded_texts, np.uint8)
        self._folded = b"".join([b" ", raw_bytes, b" " * 8]).translate(
            translation_table
        )
        is_word_byte = np.frombuffer(self._folded, np.uint8) != _SPACE_BYTE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts = boundaries[0::2]
        self._ends = boundaries[1::2]
        self.lengths = self._ends - self._starts
        self.offsets = np.searchsorted(self._starts, text_offsets + 1)
        self.counts = np.diff(self.offsets)
        self.hashes = self._hash()

    def _hash(self) -> np.ndarray:
        """Hash each word by summing position-dependent hashes of its 8-byte chunks."""
        uint64_view = np.ndarray(
            len(self._folded) - 7, "<u8", self._folded, strides=(1,)
        )

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            chunks = (
                uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(chunks + remaining_bytes.astype(np.uint64) * GOLDEN_RATIO_64)

        hashes = hash_chunks(self._starts, self.lengths)
        long_indices = np.flatnonzero(self.lengths > 8)
        n_tail_chunks = (self.lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, n_tail_chunks)
        byte_offsets = 8 * concat_ranges(1, n_tail_chunks)
        tail_hashes = hash_chunks(
            self._starts[word_indices] + byte_offsets,
            self.lengths[word_indices] - byte_offsets,
        )
        hashes[long_indices] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(n_tail_chunks)[:-1]
        )
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles within each text, and per-text offsets."""
        n_shingles = max(len(self.hashes) - width + 1, 0)
        hashes = hash_sequences([self.hashes[i : i + n_shingles] for i in range(width)])
        counts = np.maximum(self.counts - width + 1, 0)
        return hashes[concat_ranges(self.offsets[:-1], counts)], lengths_to_offsets(
            counts
        )

    def spelled(self, start: int, end: int) -> str:
        """Return the lowercased words at indices ``[start, end)``, joined by single spaces."""
        return b" ".join(
            self._folded[self._starts[start] : self._ends[end - 1]].split()
        ).decode()


def hash_sequences(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine each row of word hashes into one hash that depends on their order and count."""
    hashes = np.full(len(columns[0]), len(columns), np.uint64)
    for column in columns:
        hashes *= GOLDEN_RATIO_64
        hashes += column
    return mix64(hashes)
