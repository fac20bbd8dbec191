"""Encode text columns as token ids using a ``tokenizers`` vocabulary file."""

import codecs
import json
import os
import re
import string
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from coinmill.llm.arrays import from_binary, to_binary

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Limit each worker's cache to about 80 MB. Uncached words are re-encoded when they recur.
_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_BYTES = 32
# This byte never occurs in valid UTF-8, so it is a safe end-of-document sentinel.
_END_MARKER = b"\xff"


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_LETTER_MASK = _build_byte_mask(string.ascii_letters.encode())
_PUNCTUATION_MASK = _build_byte_mask(string.punctuation.encode())
_VISIBLE_ASCII_MASK = _build_byte_mask(bytes(range(0x21, 0x7F)))
# Bytes that cannot start a whitespace character; non-ASCII whitespace starts with C2, E1, E2 or E3.
_NON_WHITESPACE_MASK = _VISIBLE_ASCII_MASK | _build_byte_mask(
    bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)

# Latin letters with an optional leading space, which the byte-level pre-tokenizer never splits.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_ALPHABET = "".join(
    chr(0x100 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)


class Encoder:
    """A tokenizer broadcast to Spark tasks. Only the driver reads its file (a few megabytes).

    ``path`` defaults to the byte-level vocabulary in ``$TOKENIZER_DIR``. No special tokens are
    added, and special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        definition = path.read_text(encoding="utf-8")
        self.vocabulary_size = Tokenizer.from_str(definition).get_vocab_size()
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(
        self, texts: pa.Array | pa.ChunkedArray, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and per-text offsets."""
        # Workers reuse broadcast values across tasks, so the word cache persists too.
        state = self._shared.value
        if "loaded" not in state:
            state["loaded"] = _CachedWordEncoder(state["definition"])
        return state["loaded"].encode(texts, end_id)


class _CachedWordEncoder(dict):
    """Caches token ids per word, splitting texts only when that does not change their encoding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _uses_byte_level_pretokenizer(json.loads(definition))
        self._merge = self._tokenizer.model.tokenize

    def encode(
        self, texts: pa.Array | pa.ChunkedArray, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()), b"", _END_MARKER
        )
        data, text_offsets = from_binary(terminated, np.uint8)
        boundaries = (
            _find_word_boundaries(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        boundaries[text_offsets] = boundaries[text_offsets[1:] - 1] = True
        word_offsets = np.flatnonzero(boundaries)
        words = to_binary(data, word_offsets).dictionary_encode()
        self[_END_MARKER] = array("I", [end_id]).tobytes()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        encoded = pa.array(list(map(self.__getitem__, unique_words)), pa.large_binary())
        ids, id_offsets = from_binary(encoded.take(words.indices), np.uint32)
        return ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if self._by_word and _PLAIN_WORD_PATTERN.fullmatch(text):
            tokens = self._merge(
                codecs.charmap_decode(word, "strict", _BYTE_ALPHABET)[0]
            )
            ids = array("I", [token.id for token in tokens]).tobytes()
        else:
            ids = array(
                "I", self._tokenizer.encode(text, add_special_tokens=False).ids
            ).tobytes()
        if len(self) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids


def _uses_byte_level_pretokenizer(definition: dict) -> bool:
    """Check whether standard byte-level pre-tokenization is the only step before BPE merges."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["model"].get("dropout")
        and all(token["special"] for token in definition["added_tokens"])
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of offsets where the byte-level pre-tokenizer splits in any wider context.

    Boundaries fall before a word's leading space, between a letter and punctuation, and on both
    sides of an isolated newline.
    """
    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[:-2] = (data[:-1] == ord(" ")) & _NON_WHITESPACE_MASK[data[1:]]
    boundaries[1:-1] |= _LETTER_MASK[data[:-1]] & _PUNCTUATION_MASK[data[1:]]
    newlines = np.flatnonzero(data == ord("\n"))
    isolated = newlines[
        _VISIBLE_ASCII_MASK[data[newlines - 1]]
        & _NON_WHITESPACE_MASK[data[newlines + 1]]
    ]
    boundaries[isolated] = boundaries[isolated + 1] = True
    return boundaries
