"""Test that exact deduplication keeps the same rows on the heavy-hitter and regular paths."""

import duckdb
import pytest
from pyspark.sql import functions as F

from coinmill.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
)
from coinmill.llm.jobs import exact_duplicate_groups
from coinmill.sql import load_sql
from tests.llm.corpora import documents, edge_case_docs
from tests.support import assert_same_rows, get_physical_plan, values

SKEWED_DOCS = [
    (n, f"rare {n // 2}" if n % 3 else "h ot" + " " * (n % 7)) for n in range(100, 1000)
]


def run_reference_sql(docs):
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        return connection.sql(load_sql("exact_duplicate_groups")).to_arrow_table()


def test_sample_matches_reference_sql(spark, sample_dir, sample_docs):
    expected = run_reference_sql(documents(spark, sample_docs))
    assert_same_rows(exact_duplicate_groups(spark, sample_dir), expected)


@pytest.mark.parametrize("counters", [4, None])
@pytest.mark.parametrize(
    "rows", [edge_case_docs() + SKEWED_DOCS, []], ids=["odd", "empty"]
)
def test_heavy_hitter_split_does_not_change_result(spark, rows, counters):
    docs = documents(spark, rows)
    assert_same_rows(find_exact_duplicates(docs, counters), run_reference_sql(docs))


@pytest.mark.parametrize("counters", [1, None])
def test_keeps_one_complete_row_per_duplicate_group(spark, counters):
    expected = [
        (2, "a b"),
        (5, "é\n"),
        (6, " "),
        (7, "A b"),
        (8, "a\xa0b"),
        (None, "nameless"),
    ]
    duplicates = [
        (1, "ab"),
        (3, "a\tb"),
        (None, "a b"),
        (4, "é"),
        (0, None),
        (9, ""),
        *expected,
    ]
    actual = drop_exact_duplicates(documents(spark, duplicates + expected), counters)
    assert_same_rows(actual, documents(spark, expected))


def test_finds_heavy_hitter_with_exact_count(spark):
    digest = F.when(F.col("id") % 3 == 1, "hot").otherwise(F.col("id").cast("string"))
    fingerprints = spark.range(30_000).select(
        digest.alias("digest"), F.col("id").alias("claim")
    )
    actual = find_heavy_hitters(fingerprints, counters=32)
    assert values(actual, "digest", "winner", "group_size") == [("hot", 1, 10_000)]


def test_plan_deduplicates_heavy_hitters_before_single_shuffle_without_python_udfs(
    spark,
):
    docs = spark.range(99).selectExpr("id AS doc_id", "string(id % 2) AS text")
    plan = get_physical_plan(drop_exact_duplicates(docs))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")
    assert "Python" not in plan
    assert "Arrow" not in plan
