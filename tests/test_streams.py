"""Streams must produce the same table regardless of input order, redelivery and restarts.

Each stream receives the edge-case rows in three batches in random order, with some rows redelivered.
During the second batch, a failure is injected after every write and the stream is restarted.
"""

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from coinmill.schemas import TOPICS
from coinmill.sources.inputs import read_input, stream_files
from coinmill.sources.logs import FolderLog
from coinmill.sources.storage import Storage
from coinmill.sources.tables import KeyedTable, Table
from coinmill.sql import load_sql
from coinmill.streaming import (
    aggregates,
    alerts,
    ingest,
    matching,
    publishing,
    sessions,
)
from tests.expected_messages import (
    normalize_rows,
    healthy_runs,
    extract_messages,
    usable_responses,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    at,
    append_stream_file,
    read_input_rows,
    message,
    run_concurrently,
    run_sql,
    settings,
    values,
)

# Takes the log, output directory and data directory, drains the log and returns the result.
StreamStarter = Callable[[FolderLog, Path, str], DataFrame]


def appending(stream: Callable[[FolderLog, Table], None]) -> StreamStarter:
    def start(log, folder, _):
        table = Table(log.spark, folder / "table")
        stream(log, table)
        return table.read()

    return start


def make_ingest_starter(topic: str) -> StreamStarter:
    return appending(lambda log, table: ingest.ingest_topic(log, topic, table))


def make_tracking_starter(
    stream, key_columns, read_result=KeyedTable.read
) -> StreamStarter:
    def start(log, folder, _):
        table = KeyedTable(log.spark, folder / "table", key_columns, max_upserts=1)
        stream(log, table)
        return read_result(table)

    return start


def routing(log, folder, _):
    on_time_table = Table(log.spark, folder / "live")
    quarantine_table = Table(log.spark, folder / "aside")
    ingest.route_by_timeliness(log, on_time_table, quarantine_table)
    routed_df = (
        on_time_table.read()
        .filter("route = 'on_time'")
        .union(quarantine_table.read().filter("route != 'on_time'"))
    )
    columns = [
        "msg_partition",
        "msg_offset",
        "gecko_id",
        "last_updated",
        "lag_seconds",
        "route",
    ]
    return routed_df.select(*columns)


def enriching(log, folder, data_dir):
    table = Table(log.spark, folder / "table")
    ingest.enrich_from_catalog(
        log, read_input(log.spark, data_dir, "catalog_history"), table
    )
    return table.read()


def publishing_responses(source, folder, _):
    spark = source.spark
    outbox = Table(spark, folder / "outbox")
    log = FolderLog(spark, str(folder / "published"))
    publishing.publish_responses(
        stream_files(spark, source.path, "api_responses"), log, outbox
    )
    return outbox.read()


LOG_STREAMS: dict[str, StreamStarter] = {
    "stream_price_alerts": make_tracking_starter(alerts.track_alerts, alerts.ALERT_KEY),
    "stream_topic_match": make_tracking_starter(
        matching.track_matches, matching.MATCH_KEY
    ),
    "stream_quote_sessions": make_tracking_starter(
        sessions.track_sessions, sessions.SESSION_KEY, sessions.read_sessions
    ),
    "stream_latest_quotes": make_tracking_starter(
        aggregates.track_latest_quotes, aggregates.LATEST_KEY
    ),
    "stream_hourly_candles": make_tracking_starter(
        aggregates.track_hourly_candles, aggregates.CANDLE_KEY, aggregates.read_candles
    ),
    "stream_sliding_turnover": make_tracking_starter(
        aggregates.track_turnover, aggregates.PERIOD_KEY, aggregates.read_turnover
    ),
    "markets_incremental_ingest": make_ingest_starter("markets"),
    "catalog_incremental_ingest": make_ingest_starter("lists"),
    "stream_dedup_snapshots": appending(ingest.ingest_distinct_snapshots),
    "stream_late_quotes": routing,
    "stream_catalog_enrich": enriching,
}
PUBLISH_STREAM_NAME = "stream_response_publish"


@pytest.fixture(scope="module")
def root(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("streams")


@pytest.fixture(scope="module")
def after_rough_ride(spark, rough_dir, root):
    failing_streams: set[str] = set()
    original_rename = Storage.rename

    def rename_then_fail(storage, source, target):
        original_rename(storage, source, target)
        if Path(target).relative_to(root).parts[0] in failing_streams:
            raise OSError("killed after a write")

    def run_with_failures(name: str):
        start = LOG_STREAMS.get(name, publishing_responses)
        table_name = "message_log" if name in LOG_STREAMS else "api_responses"
        rows = read_input_rows(rough_dir, table_name)
        folder = root / name
        folder.mkdir()

        def drain_with_retries() -> tuple[DataFrame, int]:
            for restarts in range(10):
                try:
                    return (
                        start(
                            FolderLog(spark, str(folder / "source")), folder, rough_dir
                        ),
                        restarts,
                    )
                except StreamingQueryException as error:
                    assert "killed after a write" in str(error)
                    # This stream repeats its only write on batch replay, so fail it just once.
                    if name == "stream_latest_quotes":
                        failing_streams.discard(name)
            raise AssertionError("the stream makes no progress")

        append_stream_file(folder / "source", table_name, rows[0::3])
        drain_with_retries()
        failing_streams.add(name)
        redelivered_rows = rows[0::30] if table_name == "message_log" else []
        append_stream_file(folder / "source", table_name, rows[1::3] + redelivered_rows)
        _, restarts = drain_with_retries()
        assert restarts > 0
        failing_streams.discard(name)
        append_stream_file(folder / "source", table_name, rows[2::3] + redelivered_rows)
        drain_with_retries()
        result_df, _ = drain_with_retries()
        return result_df.toArrow()

    with pytest.MonkeyPatch.context() as patch, settings(spark, LARGE_DATA_SETTINGS):
        patch.setattr(Storage, "rename", rename_then_fail)
        return run_concurrently([PUBLISH_STREAM_NAME, *LOG_STREAMS], run_with_failures)


@pytest.mark.parametrize("name", LOG_STREAMS)
def test_output_matches_sql_after_redelivery_and_restarts(
    after_rough_ride, rough_dir, name
):
    assert_same_rows(
        after_rough_ride[name].result(), run_sql(rough_dir, load_sql(name))
    )


def test_publishes_responses_from_healthy_runs(
    spark, after_rough_ride, rough_dir, root
):
    healthy_run_ids = healthy_runs(rough_dir)
    expected = [
        record
        for row in usable_responses(rough_dir)
        if row["run_id"] in healthy_run_ids
        if row["endpoint"] == "coins/markets" or row["crawler"] == "lists"
        for record in extract_messages(row)
    ]
    columns = ["response_id", "pos", "run_id", "topic", "message"]
    outbox = after_rough_ride[PUBLISH_STREAM_NAME].result()
    assert_same_rows(
        normalize_rows(outbox, *columns), normalize_rows(expected, *columns)
    )

    log_df = FolderLog(spark, str(root / PUBLISH_STREAM_NAME / "published")).read(
        *TOPICS
    )
    published_df = log_df.selectExpr("topic", "CAST(msg_value AS string) AS message")
    assert_same_rows(
        normalize_rows(published_df, "topic", "message"),
        normalize_rows(expected, "topic", "message"),
    )


class QuoteFeed:
    """Sends quotes for a single coin to a stream in small batches."""

    def __init__(self, spark, folder: Path, name: str):
        self.log = FolderLog(spark, str(folder / "log"))
        self.folder = folder
        self.start = LOG_STREAMS[name]
        self.offset = 0

    def send(self, *quotes: tuple[float, float]) -> DataFrame:
        rows = []
        for hours, price in quotes:
            self.offset += 1
            quote = {
                "gecko_id": "a",
                "last_updated": at(hours=hours),
                "current_price": price,
            }
            rows.append(message(self.offset, quote))
        append_stream_file(self.folder / "log", "message_log", rows)
        return self.start(self.log, self.folder, "")


def test_late_quotes_and_corrections_retract_alerts(spark, tmp_path):
    feed = QuoteFeed(spark, tmp_path, "stream_price_alerts")
    alerts_df = feed.send((0, 100), (2000, 116), (4000, 200))
    assert values(alerts_df, "previous_price", "current_price") == [
        (100, 116),
        (116, 200),
    ]
    assert values(feed.send((1000, 108)), "previous_price", "current_price") == [
        (116, 200)
    ]
    assert values(feed.send((4000, 120)), "current_price") == []


def test_late_quote_merges_two_sessions(spark, tmp_path):
    feed = QuoteFeed(spark, tmp_path, "stream_quote_sessions")
    assert values(feed.send((0, 1), (12, 1), (13, 0), (30, 1)), "messages") == [1, 2, 1]
    assert values(feed.send(), "messages") == [1, 2, 1]
    merged_sessions = values(
        feed.send((6, 1)), "session_start", "session_end", "messages"
    )
    assert merged_sessions == [(at(), at(hours=13), 4), (at(hours=30), at(hours=30), 1)]


def test_backlog_is_processed_in_size_limited_batches(spark, tmp_path):
    for start_offset in range(3):
        append_stream_file(
            tmp_path / "log",
            "message_log",
            [message(start_offset + i, {}) for i in range(2)],
        )
    table = Table(spark, tmp_path / "markets")
    log = FolderLog(spark, str(tmp_path / "log"), max_bytes_per_batch=1)
    ingest.ingest_topic(log, "markets", table)
    assert values(table.read(), "msg_offset") == [0, 1, 2, 3]
    assert len(list((tmp_path / "markets").glob("commit=*"))) == 3


def test_running_stream_ingests_new_files_until_stopped(spark, tmp_path):
    (tmp_path / "log").mkdir()
    log = FolderLog(spark, str(tmp_path / "log"))
    table = Table(spark, tmp_path / "lists")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(ingest.ingest_topic, log, "lists", table, every="1 second")
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            for expected_count in (1, 2):
                log.publish(spark.sql("SELECT '{}' AS message"), "lists")
                deadline = time.monotonic() + 120
                while not (table.exists() and table.read().count() == expected_count):
                    assert time.monotonic() < deadline
                    time.sleep(0.2)
        finally:
            query.stop()
    future.result()


def test_empty_log_produces_empty_table(spark, tmp_path):
    (tmp_path / "log").mkdir()
    table = Table(spark, tmp_path / "lists")
    ingest.ingest_topic(FolderLog(spark, str(tmp_path / "log")), "lists", table)
    assert values(table.read(), "platforms") == []
