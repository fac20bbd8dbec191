"""Check that skew-aware joins and rankings match Spark's built-ins and distribute hot keys."""

import statistics
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from coinmill.operators.joins import SALT_COLUMN, HotKeys, Lookup, salted_join
from coinmill.operators.ranking import (
    exact_medians,
    top_n_per_group,
    with_row_numbers,
    with_ranks,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    to_records,
    settings,
    values,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

NUM_ROWS = 3000


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: a third of the rows share one key and a third have a null key."""
    id_col = F.col("id")
    key_col = F.when(id_col % 3 == 0, 0).when(id_col % 3 == 1, id_col % 200)
    return spark.range(NUM_ROWS).select(
        key_col.alias("key"), id_col, (id_col % 17 / 2).alias("value")
    )


@pytest.fixture
def names(spark):
    id_col = F.col("id")
    return spark.range(150).select(
        (id_col % 100).alias("key"), id_col.cast("string").alias("name")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, names, how):
    assert_same_rows(
        salted_join(rows, names, ["key"], ["id"], how), rows.join(names, "key", how)
    )


def test_hot_and_null_keys_are_salted_evenly(rows):
    bucket_sizes = Counter(
        values(HotKeys(rows, ["key"]).scatter(rows, ["id"]), "key", SALT_COLUMN)
    )
    assert max(bucket_sizes.values()) < NUM_ROWS / 12
    assert {key for key, salt in bucket_sizes if salt} == {0, None}


def test_salting_handles_many_hot_keys(spark):
    df = spark.range(60_000).select("id", (F.col("id") % 1500).alias("key"))
    shuffle_conf = {"spark.sql.shuffle.partitions": "3000"}
    with settings(
        spark, shuffle_conf | {"spark.sql.adaptive.coalescePartitions.enabled": "true"}
    ):
        hot_keys = HotKeys(df, ["key"])
    salt_counts_df = (
        hot_keys.scatter(df, ["id"])
        .groupBy("key")
        .agg(F.count_distinct(SALT_COLUMN).alias("salts"))
    )
    assert salt_counts_df.filter("salts > 1").count() == 1500


def test_lookup_is_broadcast_only_within_threshold(spark, rows, names):
    lookup = Lookup(names, ["key"])
    for threshold, is_broadcast in [("1MB", True), ("1k", False)]:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            plan = get_physical_plan(lookup.join_to(rows, spread_by=["id"]))
        assert ("BroadcastHashJoin [key" in plan) == is_broadcast
        assert (SALT_COLUMN in plan) != is_broadcast


@pytest.mark.parametrize("group", [[], ["key"]])
def test_row_numbers_and_ranks_match_window_functions(rows, group):
    rows = rows.dropna()
    order_by = [F.desc("value"), F.col("id")]
    window = Window.partitionBy(*group)
    expected_df = rows.select(
        "id",
        F.row_number().over(window.orderBy(*order_by)).cast("bigint").alias("place"),
        F.count("*").over(window).alias("group_size"),
        F.rank().over(window.orderBy(order_by[0])).cast("bigint").alias("rank"),
    )
    actual_df = with_ranks(
        with_row_numbers(rows, group, order_by), tie=[*group, "value"]
    )
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)


def test_medians_are_exact(rows):
    rows, groups = rows.dropna(), {}
    for row in to_records(rows):
        groups.setdefault(row["key"], []).append(row["value"])
    expected = [
        {"key": key, "median": statistics.median(group)}
        for key, group in groups.items()
    ]
    assert_same_rows(exact_medians(rows, ["key"], "value", unique="id"), expected)


def test_top_n_applies_partial_limit_before_shuffle(rows):
    plan = get_physical_plan(top_n_per_group(rows, ["key"], ["id"], 3))
    assert plan.index("Exchange") < plan.index("3, Partial")
