"""Test the distributed Kneser-Ney model against a recursive in-memory reference implementation."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from coinmill.llm.hash_arrays import HashArrays, write_shard
from coinmill.llm.jobs import score_with_language_model
from coinmill.llm.kneser_ney import (
    KneserNeyModel,
    compute_modified_discounts,
    train_kneser_ney,
)
from tests.llm.corpora import (
    Doc,
    documents,
    edge_case_docs,
    generate_prose,
    split_words,
)
from tests.support import assert_same_rows, to_records, values

START, END = "<start of text>", "<end of text>"


class ReferenceKneserNey:
    def __init__(self, docs: list[Doc], order: int):
        self.order = order
        self.counts = {
            order: Counter(ngram for _, text in docs for ngram in self.ngrams(text))
        }
        self.words = Counter(ngram[-1] for ngram in self.counts[order].elements())
        self.discounts = {}
        self.total = Counter()
        self.set_aside = defaultdict(float)
        for width in range(order, 0, -1):
            self.counts[width - 1] = Counter(ngram[1:] for ngram in self.counts[width])
            n = Counter(self.counts[width].values())
            self.discounts[width] = [
                0,
                *compute_modified_discounts(n[1], n[2], n[3], n[4]),
            ]
            for ngram, count in self.counts[width].items():
                self.total[ngram[:-1]] += count
                self.set_aside[ngram[:-1]] += self.discounts[width][min(count, 3)]

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = [START] * (self.order - 1) + split_words(text) + [END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.words) + 1)
        backoff_prob = self.probability(ngram[1:])
        context = ngram[:-1]
        count = self.counts[len(ngram)][ngram]
        if not self.total[context]:
            return backoff_prob
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (discounted_count + self.set_aside[context] * backoff_prob) / self.total[
            context
        ]

    def scores(self, docs: list[Doc]) -> list[dict]:
        smoothed_total = self.words.total() + 0.5 * (len(self.words) + 1)
        return [
            {
                "doc_id": doc_id,
                "n_tokens": len(ngrams),
                "n_known": sum(ngram[-1] in self.words for ngram in ngrams),
                "base_score": sum(
                    math.log10((self.words[g[-1]] + 0.5) / smoothed_total)
                    for g in ngrams
                ),
                "score": sum(math.log10(self.probability(ngram)) for ngram in ngrams),
            }
            for doc_id, ngrams in ((doc_id, self.ngrams(text)) for doc_id, text in docs)
        ]


def test_computes_discounts_from_counts_of_counts():
    assert compute_modified_discounts(100, 50, 30, 15) == pytest.approx([0.5, 1.1, 2.0])
    assert (
        compute_modified_discounts(9, 0, 0, 0)
        == compute_modified_discounts(9, 1, 90, 1)
        == [0.5, 1.0, 1.5]
    )


@pytest.mark.parametrize(
    "context", [(START, START), ("de", "de"), ("never", "de"), ("a", "b")]
)
def test_reference_probabilities_sum_to_one(context):
    model = ReferenceKneserNey(
        [(n, generate_prose(n, 50, vocabulary=60)) for n in range(40)], order=3
    )
    next_words = [*model.words, "unseen"]
    assert sum(
        model.probability((*context, word)) for word in next_words
    ) == pytest.approx(1)


def test_sample_matches_reference_and_beats_unigram_baseline(
    spark, sample_dir, sample_docs
):
    train_docs = [doc for doc in sample_docs if zlib.crc32(b"%d" % doc[0]) % 5 != 1]
    model = ReferenceKneserNey(train_docs, order=3)
    actual = score_with_language_model(spark, sample_dir).toArrow()
    expected = model.scores(sample_docs)
    assert_same_rows(actual.select(list(expected[0])), expected)
    assert set(values(actual, "train_tokens")) == {model.words.total()}
    held_out = [row for row in to_records(actual) if row["held_out"]]
    assert len(held_out) == len(sample_docs) - len(train_docs)
    assert sum(row["score"] - row["base_score"] for row in held_out) > 0


@pytest.mark.parametrize(("order", "max_fan_out"), [(1, 256), (2, 256), (3, 2), (5, 3)])
def test_edge_cases_match_reference_across_shards_and_fan_outs(
    spark, tmp_path, order, max_fan_out
):
    train_docs = edge_case_docs() + [
        (n, generate_prose(n % 50, 20)) for n in range(600)
    ]
    eval_docs = [*edge_case_docs(), (9, generate_prose(-1, 300, vocabulary=90_000))]
    train_kneser_ney(
        documents(spark, train_docs), str(tmp_path), order, 150_000, max_fan_out
    )
    actual = KneserNeyModel.load(spark, str(tmp_path)).score(
        documents(spark, eval_docs)
    )
    assert_same_rows(
        actual.drop("perplexity"),
        ReferenceKneserNey(train_docs, order).scores(eval_docs),
    )


def test_empty_corpus_trains_model_with_empty_vocabulary(spark, tmp_path):
    model = train_kneser_ney(documents(spark, []), str(tmp_path))
    actual = model.score(documents(spark, [(1, "a b")]))
    assert values(actual, "n_tokens", "n_known", "score", "perplexity") == [
        (3, 0, 0.0, 1.0)
    ]
    assert model.score(documents(spark, [])).isEmpty()
    with pytest.raises(FileExistsError):
        train_kneser_ney(documents(spark, []), str(tmp_path))


def test_hash_arrays_store_large_counts_and_return_zero_for_missing_keys(tmp_path):
    hashes = np.random.default_rng(0).integers(0, 2**64, 3000, np.uint64)
    counts = np.arange(2000) ** 5
    write_shard(str(tmp_path), 0, hashes[:2000], [counts, counts % 3])
    actual = HashArrays(str(tmp_path), n_shards=1).lookup(hashes)
    assert np.array_equal(actual[:, :2000], [counts, counts % 3])
    assert not actual[:, 2000:].any()
