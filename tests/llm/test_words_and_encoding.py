"""Test vectorized word splitting and encoding against per-text reference implementations."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coinmill.llm.arrays import stable_argsort, slice_text_batches
from coinmill.llm.encoding import Encoder
from coinmill.llm.words import Words
from tests.llm.corpora import split_words

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x00\x1c\x85\xa0\xad.,'!<|>1aZéß×ɏя字🚀",
    "  ",
    "'s",
    "'ll",
    "abcdefgh",
]
EDGE_CASE_FRAGMENTS += [
    chr(0x2003),
    chr(0x2028),
    chr(0x3000),
    chr(0x1680),
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join), min_size=1
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=500, deadline=None, database=None, derandomize=True
)


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_word_hashes_are_consistent_and_collision_free(texts):
    words = Words(pa.array(texts))
    expected = [split_words(text) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    flat_words = [word for doc_words in expected for word in doc_words]
    assert (
        len(set(zip(flat_words, words.hashes)))
        == len(set(flat_words))
        == len(set(words.hashes))
    )


@HYPOTHESIS_SETTINGS
@given(TEXTS | st.lists(st.text(), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts), end_id=7)
    actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
    assert actual == [[*ids_of(text), 7] for text in texts]


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    text = "Don't  SPLIT,this\nup"
    ids, _ = Encoder(spark, path).encode(pa.array([text, ""]), end_id=0)
    expected_ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert ids.tolist() == [*expected_ids, 0, 0]


@pytest.mark.parametrize("base", [0, 2**64 - 100])
def test_argsort_is_stable_and_respects_low_order_bits(base):
    keys = np.random.default_rng(0).integers(0, 99, 5000).astype(np.uint64) + np.uint64(
        base
    )
    assert stable_argsort(keys).tolist() == np.argsort(keys, kind="stable").tolist()


def test_slices_preserve_rows_and_exceed_size_limit_by_at_most_one_text():
    batch = pa.record_batch({"text": ["a" * size for size in (0, 4, 4, 4, 50, 0, 1)]})
    assert [chunk.num_rows for chunk in slice_text_batches([batch, batch[:0]], 10)] == [
        4,
        1,
        2,
    ]
