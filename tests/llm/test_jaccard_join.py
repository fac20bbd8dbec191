"""Test the prefix-tree Jaccard join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coinmill.llm import jaccard_join
from coinmill.llm.arrays import lengths_to_offsets
from coinmill.llm.jaccard_join import drop_near_duplicates, jaccard_components
from coinmill.llm.jobs import cluster_near_duplicates
from coinmill.llm.prefix_tree import PrefixTree
from tests.llm.corpora import (
    Doc,
    documents,
    edge_case_docs,
    generate_prose,
    split_words,
)
from tests.support import assert_same_rows, values


def reference_component_ids(
    labeled_sets: list[tuple[int, set]], threshold: Fraction
) -> dict[int, int]:
    components = {label: {label} for label, _ in labeled_sets}
    for (left, left_set), (right, right_set) in combinations(labeled_sets, 2):
        sizes = sorted([len(left_set), len(right_set)])
        if (
            components[left] is not components[right]
            and sizes[0] >= threshold * sizes[1] > 0
        ):
            if (overlap := len(left_set & right_set)) >= threshold * (
                sum(sizes) - overlap
            ):
                merged = components[left] | components[right]
                components |= dict.fromkeys(merged, merged)
    return {label: min(component) for label, component in components.items()}


def brute_force(docs: list[Doc], width: int, threshold: float) -> list[dict]:
    def build_shingles(words: list[str]) -> set:
        starts = range(max(len(words) - width + 1, 1)) if words else []
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = [
        (doc_id, build_shingles(split_words(text))) for doc_id, text in docs
    ]
    component_ids = reference_component_ids(
        [s for s in shingle_sets if s[0] is not None], Fraction(str(threshold))
    )
    return [
        {"doc_id": i, "n_shingles": len(shingles), "component_id": component_ids.get(i)}
        for i, shingles in shingle_sets
    ]


def generate_near_duplicates(n_docs: int) -> list[Doc]:
    """Generate chains of randomly edited texts, so many pairs are near any similarity threshold."""
    rng = random.Random(0)
    texts = [
        generate_prose(seed, size, vocabulary=50).split()
        for seed, size in enumerate([3, 30, 90])
    ]
    while len(texts) < n_docs:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = rng.choice(
                [[], ["de"], [str(len(texts))]]
            )
        texts.append(words)
    return list(zip(rng.sample(range(10, 9999), n_docs), map(" ".join, texts)))


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 20), st.sets(st.integers(0, 9), min_size=1)),
        min_size=1,
    ),
    st.fractions(Fraction(1, 10), 1, max_denominator=10),
)
def test_prefix_tree_components_match_brute_force(labeled_sets, threshold):
    sizes = np.array([len(shingle_set) for _, shingle_set in labeled_sets])
    shingles = np.array(
        [shingle for _, shingle_set in labeled_sets for shingle in sorted(shingle_set)],
        np.uint64,
    )
    labels = np.array([label for label, _ in labeled_sets])
    actual = PrefixTree(shingles, lengths_to_offsets(sizes), sizes).unite(
        labels, threshold
    )
    assert actual.tolist() == list(
        map(reference_component_ids(labeled_sets, threshold).get, labels)
    )


def test_sample_matches_brute_force(spark, sample_dir, sample_docs):
    assert_same_rows(
        cluster_near_duplicates(spark, sample_dir), brute_force(sample_docs, 3, 0.9)
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("width", "threshold"), [(3, 0.9), (5, 0.8)])
def test_edge_cases_match_brute_force_with_small_tiles(spark, width, threshold):
    docs = [
        *edge_case_docs(),
        (9, generate_prose(2, 149_000)),
        *generate_near_duplicates(400),
    ]
    actual = jaccard_components(
        documents(spark, docs), width, threshold, 8000, block_bytes=200_000
    )
    assert_same_rows(actual, brute_force(docs, width, threshold))


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix: str, n_words: int) -> str:
        return " ".join(f"{prefix}{number}" for number in range(n_words))

    expected = [
        (1, make_text("a", 12)),
        (3, make_text("b", 14)),
        (4, make_text("b", 11)),
        (5, "Hi"),
    ]
    expected += [(7, None), (8, None), (None, "hi")]
    duplicates = [(2, make_text("a", 14)), (6, " hI\n")]
    assert_same_rows(
        drop_near_duplicates(documents(spark, expected + duplicates)),
        documents(spark, expected),
    )


def test_large_near_duplicate_cluster_uses_two_tiles_per_distinct_document(
    spark, monkeypatch
):
    tile_counts = []
    original_join_tiles = jaccard_join._join_tiles

    def join_tiles_spy(members, *args):
        tile_counts.append(sum(map(len, values(members, "tiles"))))
        return original_join_tiles(members, *args)

    monkeypatch.setattr(jaccard_join, "_join_tiles", join_tiles_spy)
    docs = documents(
        spark, [(n, f"{generate_prose(0, 100)} {n % 1500}") for n in range(3000)]
    )
    assert set(
        values(jaccard_components(docs, chunk_shingles=30_000), "component_id")
    ) == {0}
    assert tile_counts == [2 * 1500, 0]


def test_empty_input_returns_no_components(spark):
    assert jaccard_components(documents(spark, [])).isEmpty()
