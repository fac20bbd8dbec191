"""Test the prefix-filtered decontamination join against brute-force n-gram matching."""

import hashlib
from collections import defaultdict

import pytest

from coinmill.llm import bloom
from coinmill.llm.decontamination import find_benchmark_matches, drop_contaminated
from coinmill.llm.jobs import measure_contamination
from coinmill.operators.python_rows import create_small_df
from tests.llm.corpora import (
    Doc,
    documents,
    edge_case_docs,
    generate_prose,
    split_words,
)
from tests.support import assert_same_rows, read_input_rows, values

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
TWELVE_WORDS = "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11 w12"


def benchmark(spark, items: list[Doc]):
    rows = [
        {"item_id": item_id, "text": text, "width": "theirs"} for item_id, text in items
    ]
    return create_small_df(spark, rows, "item_id long, text string, width string")


def brute_force(docs: list[Doc], items: list[Doc]) -> list[dict]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text, WORD_PATTERN)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    rows = []
    for doc_id, text in docs:
        words = split_words(text, WORD_PATTERN)
        matched_positions = set()
        matched_ids = set()
        for width in set(map(len, ngram_index)):
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + width])):
                    matched_positions.update(range(start, start + width))
                    matched_ids |= item_ids - {None}
        counts = {"n_words": len(words), "n_hit": len(matched_positions)}
        rows.append(
            {"doc_id": doc_id, **counts, "item_ids": sorted(map(str, matched_ids))}
        )
    return rows


def test_sample_matches_brute_force(spark, sample_dir, sample_docs):
    items = [
        (row["item_id"], row["text"])
        for row in read_input_rows(sample_dir, "benchmark")
    ]
    expected = brute_force(sample_docs, items)
    for row in expected:
        ids = row.pop("item_ids")
        digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
        row |= {
            "n_items": len(ids),
            "items_sha256": digest,
            "contaminated": row["n_hit"] > 0,
        }
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(measure_contamination(spark, sample_dir), expected)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("filter_cells", [4, 1 << 20])
def test_edge_cases_match_brute_force_for_any_bloom_filter_size(
    spark, monkeypatch, filter_cells
):
    monkeypatch.setattr(bloom, "_MAX_CELLS", filter_cells)
    docs = edge_case_docs() + [
        (n, generate_prose(n, n % 40, vocabulary=4)) for n in range(10, 300)
    ]
    items = [(n, generate_prose(-n, n % 15, vocabulary=4)) for n in range(4, 25)]
    items += [
        (None, "ONE!"),
        (30, None),
        (31, "?"),
        (32, "t endoftext"),
        *[(33, generate_prose(3, 12))] * 2,
    ]
    actual = find_benchmark_matches(documents(spark, docs), benchmark(spark, items))
    assert_same_rows(actual.drop("spans"), brute_force(docs, items))


def test_match_requires_ten_consecutive_words(spark):
    words = TWELVE_WORDS.split()
    clean_docs = [
        (1, " ".join(words[:9])),
        (2, " ".join(words[3:])),
        (3, " ".join(words[::-1])),
    ]
    docs = documents(
        spark, [*clean_docs, (4, "Before: " + "-".join(words[1:]).upper())]
    )
    items = benchmark(spark, [(1, TWELVE_WORDS)])
    spans = [{"start": 1, "end": 11}, {"start": 2, "end": 12}]
    assert values(
        find_benchmark_matches(docs, items).filter("n_hit = 11"), "spans"
    ) == [spans]
    assert_same_rows(drop_contaminated(docs, items), documents(spark, clean_docs))


def test_handles_empty_documents_or_benchmark(spark):
    assert find_benchmark_matches(
        documents(spark, []), benchmark(spark, [(1, TWELVE_WORDS)])
    ).isEmpty()
    actual = find_benchmark_matches(
        documents(spark, [(1, TWELVE_WORDS)]), benchmark(spark, [])
    )
    assert values(actual, "n_words", "n_hit", "item_ids") == [(12, 0, [])]
