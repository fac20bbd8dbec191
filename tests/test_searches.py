"""Test the graph, text and vector search operators against brute-force results."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from coinmill.operators.graphs import connected_components, shortest_paths
from coinmill.operators.near_texts import find_one_edit_pairs
from coinmill.operators.python_rows import create_small_df
from coinmill.operators.vectors import gram_matrix, find_similar_pairs
from tests.support import values


def make_memberships_df(spark, groups: list[str]):
    rows = [
        {"node": node, "group": i} for i, group in enumerate(groups) for node in group
    ]
    return create_small_df(spark, rows, "node string, group int")


def test_connected_components_link_nodes_through_shared_groups(spark):
    labels_df = connected_components(
        make_memberships_df(spark, ["ab", "bc", "cd", "xyz", "zw", "q", "ab"])
    )
    components_df = labels_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert sorted(values(components_df, "nodes")) == [list("abcd"), list("wxyz")]


def test_long_chain_is_one_component(spark):
    group_col = F.explode(F.array("id", F.col("id") + 1)).alias("group")
    chain_df = spark.range(20_000).select(F.col("id").alias("node"), group_col)
    assert values(
        connected_components(chain_df).groupBy("component").count(), "count"
    ) == [20_000]


@pytest.mark.usefixtures("as_if_large")
def test_shortest_paths_break_ties_by_smallest_predecessor(spark):
    memberships_df = make_memberships_df(
        spark, ["sc", "sb", "bd", "cd", "bc", "def", "xy"]
    )
    sources_df = create_small_df(spark, [{"node": "s"}], "node string")
    assert values(
        shortest_paths(memberships_df, sources_df), "node", "hops", "via"
    ) == [
        *[("b", 1, "s"), ("c", 1, "s"), ("d", 2, "b")],
        *[("e", 3, "d"), ("f", 3, "d"), ("s", 0, None)],
    ]


def is_one_deletion_apart(shorter: str, longer: str) -> bool:
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


@pytest.mark.usefixtures("as_if_large")
def test_finds_every_one_edit_pair_exactly_once(spark):
    rng = random.Random(1)
    texts = {"".join(rng.choices("aé🚀", k=rng.randrange(7))) for _ in range(300)}
    texts |= {"ab" * 2000, "ab" * 2000 + "c", "ab" * 1999 + "ba"}
    texts_df = create_small_df(spark, [{"text": text} for text in texts], "text string")
    actual = values(find_one_edit_pairs(texts_df), "text", "other")
    pairs = itertools.combinations(sorted(texts, key=len), 2)
    expected = [pair for pair in pairs if is_one_deletion_apart(*pair)]
    assert sorted(map(sorted, actual)) == sorted(map(sorted, expected))


@pytest.fixture(scope="module")
def matrix() -> np.ndarray:
    """Return random vectors with about 10% zeros; the first third are noisy copies of one vector."""
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((150, 40))
    vectors[:50] = vectors[:50] * 0.4 + rng.standard_normal(40)
    return vectors * (rng.random(vectors.shape) < 0.9)


def make_sparse_vectors_df(spark, matrix: np.ndarray):
    rows = [
        {
            "id": f"{i:03}",
            "indexes": np.flatnonzero(row).tolist(),
            "values": row[row != 0],
        }
        for i, row in enumerate(matrix)
    ]
    return create_small_df(
        spark, rows, "id string, indexes array<int>, values array<double>"
    )


def test_similar_pairs_keep_high_recall_when_oversized_buckets_are_split(spark, matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    pairs_df = find_similar_pairs(
        make_sparse_vectors_df(spark, matrix), 0.75, bucket_size=20
    )
    actual = values(pairs_df, "id_a", "id_b", "similarity", "shared")
    for id_a, id_b, similarity, shared_count in actual:
        a, b = int(id_a), int(id_b)
        assert a < b
        assert 0.75 <= similarity == pytest.approx(cosines[a, b])
        assert shared_count == np.count_nonzero(matrix[a] * matrix[b])
    assert len(actual) >= 0.97 * np.count_nonzero(np.triu(cosines >= 0.75, 1)) > 300


def test_gram_matrix_sums_across_partitions(spark, matrix):
    actual = np.zeros((40, 40))
    gram_df = gram_matrix(make_sparse_vectors_df(spark, matrix).repartition(5))
    for i, j, product in values(gram_df, "low", "high", "product"):
        actual[i, j] = product
    assert actual == pytest.approx(np.triu(matrix.T @ matrix))
