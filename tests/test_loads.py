"""Tests for batch loads and merges from the log: rerun behaviour and quarantined records."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from coinmill.operators.history import QUOTE_KEY
from coinmill.operators.increments import with_day_partition
from coinmill.plans.ingest.loads import load_missing, load_topic
from coinmill.plans.ingest.stages import log_preview
from coinmill.plans.quality.messages import quarantine_messages
from coinmill.plans.store import merges
from coinmill.plans.store.repairs import backfill_metrics
from coinmill.plans.store.retention import apply_retention
from coinmill.schemas import TOPICS
from coinmill.sources.inputs import read_input
from coinmill.sources.logs import FolderLog, recorded_log
from coinmill.sources.tables import DailyTable, KeyedTable, Table
from coinmill.sql import load_sql
from tests.support import (
    assert_same_rows,
    at,
    append_stream_file,
    make_input_df,
    message,
    run_sql,
    values,
)


def make_folder_log(spark, base_dir, messages: list[dict]) -> FolderLog:
    append_stream_file(base_dir / "log", "message_log", messages)
    return FolderLog(spark, str(base_dir / "log"))


def test_load_topic_appends_duplicates_on_rerun(spark, tmp_path):
    messages = [
        message(5, {"gecko_id": "a"}),
        message(900, None),
        message(1, {}, "lists"),
    ]
    log = make_folder_log(spark, tmp_path, messages)
    table = Table(spark, tmp_path / "markets")
    for _ in range(2):
        load_topic(log, "markets", table)
    assert values(table.read(), "gecko_id") == ["a", "a", None, None]


def test_publish_assigns_increasing_positions(spark, tmp_path):
    log = FolderLog(spark, str(tmp_path))
    for text in "ab":
        log.publish(
            spark.range(6, numPartitions=3).select(F.lit(text).alias("message")),
            "lists",
        )
    published_df = (
        log.read("lists").select("msg_partition", "msg_offset", "msg_value").distinct()
    )
    assert values(published_df, "msg_value") == [b"a"] * 6 + [b"b"] * 6


def test_retry_loads_only_missing_offsets(spark, tmp_path):
    messages = [
        message(offset, {}, topic) for topic in TOPICS for offset in (0, 1, 2**40)
    ]
    messages += [message(0, None, msg_partition=1), messages[1]]
    tables = {topic: Table(spark, tmp_path / topic) for topic in TOPICS}
    for attempt, batch in enumerate([messages[2:4], messages, messages], start=1):
        load_missing(make_input_df(spark, "message_log", batch), tables, attempt)
    stored = [
        values(tables[t].read(), "msg_partition", "msg_offset", "attempt")
        for t in TOPICS
    ]
    assert stored == [
        [(0, 0, 2), (0, 1, 2), (0, 2**40, 1), (1, 0, 2)],
        [(0, 0, 1), (0, 1, 2), (0, 2**40, 2)],
    ]


def test_quarantine_preserves_invalid_payloads_and_decodes_valid_messages(
    spark, tmp_path
):
    # The malformed payloads are synthetic.
    messages = [
        message(
            0, {"gecko_id": "a", "ath_date": "2024-01-01", "last_updated": "2024-01-03"}
        ),
        *[message(1, b"\xff\x00")] * 2,
        message(0, {"gecko_id": "b", "platforms": {}}, "lists"),
        message(1, b'{"gecko_id": "c", "platforms": []}', "lists"),
    ]
    valid_tables = {topic: Table(spark, tmp_path / topic) for topic in TOPICS}
    quarantine = Table(spark, tmp_path / "quarantine")
    invalid_df = quarantine_messages(
        make_folder_log(spark, tmp_path, messages), valid_tables, quarantine
    )
    assert values(invalid_df, "reason", "msg_value") == [
        ("bad_type", messages[-1]["msg_value"]),
        ("bad_encoding", b"\xff\x00"),
    ]
    assert values(valid_tables["markets"].read(), "gecko_id", "days_from_ath") == [
        ("a", 2)
    ]
    assert values(valid_tables["lists"].read(), "gecko_id", "platforms") == [("b", {})]


class FailBeforeUpsertTable(KeyedTable):
    def upsert(self, df, withdrawn=None, label=""):
        raise OSError("the cluster went away")


@pytest.mark.parametrize(
    ("merge", "source", "key", "statement"),
    [
        (merges.merge_history, "market_history", QUOTE_KEY, "market_history_merge"),
        (
            merges.upsert_latest,
            "market_history",
            merges.COIN_KEY,
            "latest_market_upsert",
        ),
        (merges.upsert_catalog, "catalog_history", merges.COIN_KEY, "catalog_upsert"),
    ],
)
def test_merges_are_resumable_and_idempotent(
    spark, rough_dir, tmp_path, merge, source, key, statement
):
    source_df = read_input(spark, rough_dir, source)
    log = recorded_log(spark, rough_dir)
    expected = run_sql(rough_dir, load_sql(statement))
    with pytest.raises(OSError, match="went away"):
        merge(source_df, log, FailBeforeUpsertTable(spark, tmp_path, key))
    table = KeyedTable(spark, tmp_path, key)
    assert_same_rows(merge(source_df, log, table), expected)
    assert_same_rows(
        merge(source_df, log, table).drop("outcome"), expected.drop_columns("outcome")
    )


def test_single_day_merge_reads_and_writes_only_its_partition(
    spark, tmp_path, monkeypatch
):
    quotes = [
        {"gecko_id": "a", "last_updated": at(days=n), "name": "old"} for n in range(60)
    ]
    history_df = make_input_df(
        spark, "market_history", [row | {"doc_id": n} for n, row in enumerate(quotes)]
    )
    log = make_folder_log(spark, tmp_path, [message(0, quotes[9] | {"name": "new"})])
    table = KeyedTable(spark, tmp_path / "history", QUOTE_KEY)
    merged_df = (
        merges.merge_history(history_df, log, table)
        .filter("name = 'new'")
        .drop("outcome")
    )
    correction_df = with_day_partition(
        spark.createDataFrame(merged_df.toArrow()), "last_updated"
    )

    read_args = []
    read_parquet = DataFrameReader.parquet
    existing_dirs = set(tmp_path.glob("history/*/part=*"))
    with monkeypatch.context() as patch:
        patch.setattr(
            DataFrameReader,
            "parquet",
            lambda *a, **k: read_args.extend(a) or read_parquet(*a, **k),
        )
        patch.setattr(KeyedTable, "read_with_outcome", lambda _: None)
        for _ in range(table.max_upserts):
            table.upsert(correction_df)
        merges.merge_history(history_df, log, table)
    written_dirs = set(tmp_path.glob("history/*/part=*")) - existing_dirs
    accessed_dirs = [
        Path(path)
        for path in [*read_args, *written_dirs]
        if "history/commit=" in str(path)
    ]
    files = [file for folder in accessed_dirs for file in folder.rglob("*.parquet")]
    assert {file.parent.name for file in files} == {"part=19732"}
    assert table.superseded()
    assert sorted(values(table.read(), "name")) == ["new"] + ["old"] * 59


def test_retention_rerun_does_not_duplicate_archived_rows(spark, tmp_path):
    timestamps = [
        at(days=day, minutes=minute) for day in (0, 1, 23, 24) for minute in (0, 1, 60)
    ]
    rows = [
        {"gecko_id": "a", "last_updated": ts, "current_price": 1.0} for ts in timestamps
    ]
    rows[2]["current_price"] = 0.0
    rows = [
        row | {"doc_id": n, "loaded_at": at(days=30)}
        for n, row in enumerate([*rows, {}])
    ]
    retained = Table(spark, tmp_path / "thinned")
    archive = Table(spark, tmp_path / "archive")
    for _ in range(2):
        apply_retention(make_input_df(spark, "market_history", rows), retained, archive)
    assert values(archive.read(), "doc_id") == [0, 2, 3, 6, 12]
    assert_same_rows(
        retained.read().union(archive.read()),
        make_input_df(spark, "market_history", rows),
    )


def test_log_preview_prints_both_decoded_schemas(spark, empty_dir, capsys):
    log_preview(spark, empty_dir)
    markets_output, _, lists_output = capsys.readouterr().out.partition("\nlists\n")
    assert "circulating_movement: double" in markets_output
    assert "platforms: map" in lists_output


def test_merge_quarantines_null_key_rows_once(spark, tmp_path):
    valid_row = {"gecko_id": "a", "last_updated": at()}
    history_df = make_input_df(
        spark, "market_history", [{"doc_id": 1}, {"doc_id": 2, **valid_row}]
    )
    log = make_folder_log(
        spark, tmp_path, [message(7, {"gecko_id": "a"}), message(8, valid_row)]
    )
    table = KeyedTable(spark, tmp_path / "history", QUOTE_KEY)
    for _ in range(2):
        merges.merge_history(history_df, log, table)
    assert values(table.side_table("keyless_rows").read(), "doc_id") == [1]
    assert values(table.side_table("keyless_messages").read(), "msg_offset") == [7]


def test_backfill_overwrites_only_requested_days(spark, tmp_path):
    def make_history_df(ath_day: int):
        timestamps = [at(hours=24, microseconds=-1), at(hours=24), at(hours=48), None]
        rows = [{"doc_id": i, "last_updated": ts} for i, ts in enumerate(timestamps)]
        return make_input_df(spark, "market_history", rows).withColumn(
            "ath_date", F.lit(at(days=ath_day))
        )

    table = DailyTable(spark, tmp_path)
    backfill_metrics(make_history_df(ath_day=0), table)
    backfilled_df = backfill_metrics(
        make_history_df(ath_day=-10), table, days=[date(2024, 1, 2), None]
    )
    assert values(backfilled_df, "doc_id") == [1, 3]
    assert values(table.read(), "days_from_ath") == [0, 11, 2, None]
    backfill_metrics(
        make_history_df(ath_day=0).filter("doc_id < 2"),
        table,
        days=[date(2024, 1, 3), None],
    )
    assert values(table.read(), "days_from_ath") == [0, 11]
