"""Tables must stay consistent after failed and repeated writes."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from coinmill.operators.increments import build_range_filter, filter_new_rows
from coinmill.operators.python_rows import create_small_df
from coinmill.sources.inputs import read_files
from coinmill.sources.logs import FolderLog
from coinmill.sources.storage import Storage
from coinmill.sources.tables import (
    PARTITION_COLUMN,
    DailyTable,
    HistoryTable,
    KeyedTable,
    Table,
)
from tests.support import get_physical_plan, values


def make_key_value_df(spark, **entries: int):
    rows = [{"key": key, "value": value} for key, value in entries.items()]
    return create_small_df(spark, rows, "key string, value int")


def read_as_dict(table: Table) -> dict:
    return dict(values(table.read(), "key", "value"))


def test_appends_accumulate_and_labeled_appends_are_idempotent(spark, tmp_path):
    table = Table(spark, tmp_path)
    assert not table.exists()
    for label in ("", "", "load-1"):
        table.append(make_key_value_df(spark, a=1), label)
    assert values(table.append(make_key_value_df(spark, b=2), "load-1"), "key") == ["a"]
    assert values(table.read(), "key") == ["a"] * 3


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.append(spark.range(2))
    failing_df = spark.range(100, numPartitions=4).filter(
        F.assert_true(F.col("id") < 99).isNull()
    )
    with pytest.raises(PySparkException):
        table.append(failing_df, "second")
    assert values(table.read(), "id") == [0, 1]
    table.append(spark.range(2, 3), "second")
    assert values(table.read(), "id") == [0, 1, 2]


def test_replace_preserves_snapshot_for_existing_readers(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.append(spark.range(3))
    snapshot_df = table.read()
    assert values(table.replace(snapshot_df.filter("id > 1")), "id") == [2]
    assert values(snapshot_df, "id") == [0, 1, 2]
    assert len(table.superseded()) == 1


def test_appended_table_is_readable_as_plain_parquet(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.append(spark.range(2))
    table.append(spark.range(2, 3), "more")
    table.side_table("notes").append(spark.range(9))
    assert values(spark.read.parquet(str(tmp_path)), "id") == [0, 1, 2]


def test_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        Table(spark, tmp_path).append(spark.range(1), "../elsewhere")


def test_upserts_update_delete_and_trigger_compaction(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], max_upserts=2)
    table.upsert(make_key_value_df(spark, a=1, b=1, c=1))
    table.upsert(
        make_key_value_df(spark, a=None, d=2),
        withdrawn=make_key_value_df(spark, b=0, c=0),
    )
    table.upsert(make_key_value_df(spark, b=3))
    assert read_as_dict(table) == {"a": None, "b": 3, "d": 2}
    assert not table.superseded()
    table.upsert(make_key_value_df(spark, d=4).withColumn("outcome", F.lit("revised")))
    assert len(table.superseded()) == 3
    actual = values(table.read_with_outcome(), "key", "value", "outcome")
    assert actual == [("a", None, "kept"), ("b", 3, "kept"), ("d", 4, "revised")]


def test_rewriting_a_day_overwrites_only_that_partition(spark, tmp_path):
    def make_daily_df(value: int, *dates: date | None):
        rows = [{"utc_day": day, "value": value} for day in dates]
        return create_small_df(spark, rows, "utc_day date, value int")

    first_day = date(2024, 1, 1)
    second_day = date(2024, 1, 2)
    table = DailyTable(spark, tmp_path)
    table.replace(make_daily_df(1, first_day, second_day, second_day, None))
    table.append(make_daily_df(2, second_day))
    assert values(table.read(), "utc_day", "value") == [
        (first_day, 1),
        (second_day, 2),
        (None, 1),
    ]
    assert "PartitionFilters: [isnotnull(utc_day" in get_physical_plan(
        table.read().filter("utc_day = '2024'")
    )


@pytest.mark.parametrize(
    ("limit", "passed"), [(64, [3, 4, 5, 41, 97]), (2, [*range(3, 42), 97])]
)
def test_range_filter_skips_gaps_between_buckets(spark, limit, passed):
    df = spark.range(100)
    keys_df = df.filter(F.col("id").isin(3, 5, 41, 97))
    range_filter = build_range_filter(keys_df, {"id": F.floor(F.col("id") / 10)}, limit)
    assert values(df.filter(range_filter), "id") == passed
    assert keys_df.filter(range_filter).count() == 4


def test_range_filter_stays_selective_with_many_buckets(spark):
    df = spark.range(100_000)
    range_filter = build_range_filter(df.filter("id <= 20000"), {"id": F.col("id")})
    assert df.filter(range_filter).count() == 20_001


def test_small_file_compaction_does_not_duplicate_rows(spark, tmp_path):
    history = HistoryTable(spark, tmp_path / "history")
    log = FolderLog(spark, f"{tmp_path}/log")
    for _ in range(2):
        history.append(spark.sql("SELECT 'a' AS gecko_id"))
        log.publish(spark.sql("SELECT '{}' AS message"), "lists")
    for table in (history, Table(spark, log.path)):
        table.replace(table.read())
    assert read_files(spark, history.path, "market_history").count() == 2
    assert log.read("lists").count() == 2


def test_failed_validation_aborts_write(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.append(spark.range(1))
    with pytest.raises(RuntimeError, match="3 rows"), table.replacing(
        spark.range(3)
    ) as staged_df:
        raise RuntimeError(f"{staged_df.count()} rows")
    assert values(table.read(), "id") == [0]


def test_commit_listing_is_cached_until_another_writer_commits(
    spark, tmp_path, monkeypatch
):
    listed_paths = []
    original_matching = Storage.matching
    monkeypatch.setattr(
        Storage,
        "matching",
        lambda *args: listed_paths.append(args[1]) or original_matching(*args),
    )
    table = Table(spark, tmp_path)
    table.append(spark.range(1))
    listed_paths.clear()
    for label in "abb":
        table.append(spark.range(1), label)
    assert table.read().count() == 3
    assert table.path not in listed_paths
    Table(spark, tmp_path).append(spark.range(1))
    assert table.read().count() == 4


def test_partition_is_compacted_independently_even_when_empty(spark, tmp_path):
    def make_partitioned_df(**entries: int):
        return make_key_value_df(spark, **entries).withColumn(
            PARTITION_COLUMN, F.ascii("key")
        )

    table = KeyedTable(spark, tmp_path, ["key"], max_upserts=1)
    table.upsert(make_partitioned_df(a=1, b=1, c=1))
    table.upsert(make_partitioned_df(a=2), withdrawn=make_partitioned_df(b=0))
    for _ in range(2):
        table.upsert(make_partitioned_df())
    assert read_as_dict(KeyedTable(spark, tmp_path, ["key"])) == {"a": 2, "c": 1}
    superseded = [folder.rpartition("/")[2] for folder in table.superseded()]
    assert superseded == ["part=97", "part=98", "commit=000000001-add-"]
    assert table.read([ord("b"), ord("z")]).inputFiles() == []


def test_filter_new_rows_uses_null_safe_equality(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.append(make_key_value_df(spark, a=None, b=1))
    incoming_df = make_key_value_df(spark, a=None, b=None).union(
        make_key_value_df(spark, b=None)
    )
    assert values(
        filter_new_rows(incoming_df, table, ["key", "value"]), "key", "value"
    ) == [("b", None)]
