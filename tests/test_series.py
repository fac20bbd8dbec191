"""Test that series split into blocks give the same results as one window over each full series."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from coinmill.operators.series import (
    BLOCK,
    Series,
    as_of_join,
    with_bounded_window,
    with_running_aggregates,
)
from tests.support import assert_same_rows, get_physical_plan, to_records

pytestmark = pytest.mark.usefixtures("as_if_large")

NUM_ROWS = 6000


@pytest.fixture
def rows(spark):
    """Return skewed rows: 1/3 in a hot-key burst, 1/6 with null keys, the rest in short series."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, "hot").when(
        row_id % 6 != 1, (row_id % 500).cast("string")
    )
    time = F.when(row_id % 3 == 0, row_id).otherwise(row_id * 10**9)
    value = F.when(row_id % 7 != 0, F.pmod(F.hash(row_id), F.lit(1000)))
    return spark.range(NUM_ROWS).withColumns({"key": key, "time": time, "value": value})


@pytest.fixture(params=["even", "sparse"])
def cut_rows(request, rows):
    """Return a DataFrame and a Series split on the full data, so sparse samples get tiny blocks."""
    df = (
        rows
        if request.param == "even"
        else rows.filter(F.pmod(F.hash("id"), F.lit(150)) == 0)
    )
    return df, Series(rows, ["key"], ["time"])


def make_full_series_window():
    return Window.partitionBy("key").orderBy("time")


def test_skewed_keys_are_split_into_balanced_blocks(rows):
    blocks_df = (
        Series(rows, ["key"], ["time"]).with_blocks(rows).groupBy("key", BLOCK).count()
    )
    block_sizes = to_records(blocks_df)
    assert max(block["count"] for block in block_sizes) < NUM_ROWS / 9
    assert {block["key"] for block in block_sizes if block[BLOCK] is not None} == {
        "hot",
        None,
    }


@pytest.mark.parametrize(("before", "after"), [(1, 0), (5, 3)])
def test_bounded_window_spans_block_boundaries(cut_rows, before, after):
    def build_window_columns(window):
        return {"nearby": F.collect_list("id").over(window.rowsBetween(-before, after))}

    df, series = cut_rows
    actual_df = with_bounded_window(
        df, series, build_window_columns, before=before, after=after
    )
    assert_same_rows(
        actual_df, df.withColumns(build_window_columns(make_full_series_window()))
    )


def test_running_aggregates_span_block_boundaries(cut_rows):
    df, series = cut_rows
    value = F.col("value")
    preceding_window = make_full_series_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = df.withColumns(
        {
            "total": F.sum(value).over(preceding_window),
            "high": F.max(value).over(preceding_window),
            "low_to_come": F.min(value).over(preceding_window.orderBy(F.desc("time"))),
        }
    )
    actual_df = with_running_aggregates(
        df,
        series,
        earlier={"total": (F.sum, value), "high": (F.max, value)},
        later={"low_to_come": (F.min, value)},
    )
    assert_same_rows(actual_df, expected_df)


def test_unsplit_series_reuse_existing_sort_order(rows):
    sorted_df = rows.withColumn(
        "previous", F.lag("value").over(make_full_series_window())
    )
    actual_df = with_running_aggregates(
        sorted_df, Series(None, ["key"], ["time"]), {"total": (F.sum, rows.value)}
    )
    preceding_window = make_full_series_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    assert get_physical_plan(actual_df).count("Sort [") == 1
    assert_same_rows(
        actual_df, sorted_df.withColumn("total", F.sum("value").over(preceding_window))
    )


def test_as_of_join_handles_skewed_timestamps(spark):
    row_id = F.col("id")
    key = F.when(row_id % 50 != 0, F.when(row_id % 10 == 1, "other").otherwise("hot"))
    time = F.when(row_id % 3 != 0, 40).when(row_id % 60 != 3, row_id % 100)
    df = spark.range(2000).select(row_id, key.alias("key"), time.alias("time"))
    lookup_df = spark.range(12).select(
        row_id, F.lit("hot").alias("key"), (row_id % 4 * 20 + 20).alias("at")
    )

    def get_expected_entry_id(row: dict) -> int | None:
        if row["key"] != "hot" or row["time"] is None:
            return None
        candidates = [
            (entry["at"], entry["id"])
            for entry in lookup_rows
            if entry["at"] <= row["time"]
        ]
        return max(candidates, default=(None, None))[1]

    lookup_rows = to_records(lookup_df)
    joined_df = as_of_join(
        df, "time", lookup_df, ["at", "id"], key=["key"], spread_by=["id"]
    )
    expected = [row | {"entry": get_expected_entry_id(row)} for row in to_records(df)]
    assert_same_rows(joined_df.withColumn("entry", F.col("entry.id")), expected)
