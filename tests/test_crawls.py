"""Tests for turning raw API responses into published messages. Inline payloads are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from coinmill.operators.python_rows import create_small_df
from coinmill.operators.responses import HEALTHY_PING, PING_KEY
from coinmill.plans.crawl import crawlers, refresh, stages
from coinmill.plans.crawl.crawlers import Publisher
from coinmill.plans.crawl.refresh import Refresh
from coinmill.plans.crawl.requests import Batching, plan_requests, write_requests
from coinmill.plans.store.listings import get_market_pages
from coinmill.schemas import TOPICS
from coinmill.sources.files import Folder
from coinmill.sources.logs import FolderLog
from coinmill.sources.services import (
    RecordedService,
    read_response_files,
    response_file_path,
)
from coinmill.sources.tables import Table
from tests.expected_messages import (
    normalize_rows,
    crawled_messages,
    healthy_runs,
    usable_responses,
)
from tests.support import (
    assert_same_rows,
    at,
    make_input_df,
    read_input_rows,
    make_response,
    values,
)

CATALOG_ENTRY = {"id": "a", "symbol": None, "name": "A", "platforms": {}}
QUOTE = {"id": "a", "atl": 0.5, "ath_change_percentage": -75, "image": "a.png"}
RESPONSES = [
    make_response(1, "ping", {PING_KEY: HEALTHY_PING}, crawler="gate"),
    make_response(2, "coins/list", [{"id": "b"}, CATALOG_ENTRY, 7], crawler="lists"),
    make_response(3, "coins/list", "<html>", crawler="lists"),
    make_response(4, "coins/list", [{"id": "a"}] * 51),
    make_response(5, "coins/markets", [None, QUOTE], request_no=0),
    make_response(6, "coins/markets", {"error": "busy"}, request_no=1),
]


def make_crawl_runs_df(spark, *run_ids: int):
    rows = [
        {"run_id": run_id, "base_url": "https://coins.example/"} for run_id in run_ids
    ]
    return make_input_df(spark, "crawl_runs", rows)


@pytest.fixture
def service(spark) -> RecordedService:
    return RecordedService(make_input_df(spark, "api_responses", RESPONSES))


@pytest.fixture
def publisher(spark, tmp_path) -> Publisher:
    return Publisher(
        spark, FolderLog(spark, str(tmp_path / "log")), str(tmp_path / "crawl")
    )


@pytest.mark.parametrize(
    ("job", "topics", "key"),
    [
        (crawlers.catalog_crawl, ["lists"], ["run_id"]),
        (crawlers.market_crawl, ["markets"], ["run_id", "batch_no"]),
        (stages.message_encode, TOPICS, ["response_id"]),
    ],
)
def test_messages_preserve_response_values(spark, data_dir, job, topics, key):
    columns = [*key, "pos", "topic", "message"]
    expected = [row for row in crawled_messages(data_dir) if row["topic"] in topics]
    assert expected
    assert_same_rows(
        normalize_rows(job(spark, data_dir), *columns),
        normalize_rows(expected, *columns),
    )


def test_only_healthy_runs_are_published(spark, rough_dir):
    known_run_ids = {run["run_id"] for run in read_input_rows(rough_dir, "crawl_runs")}
    healthy_run_ids = known_run_ids & healthy_runs(rough_dir)
    expected = [
        row for row in crawled_messages(rough_dir) if row["run_id"] in healthy_run_ids
    ]
    columns = ["topic", "msg_key", "message"]
    assert_same_rows(
        normalize_rows(refresh.log_publish(spark, rough_dir), *columns),
        normalize_rows([row | {"msg_key": None} for row in expected], *columns),
    )


def test_response_explode_preserves_all_elements(spark, data_dir):
    expected = [
        {"response_id": row["response_id"], "pos": pos, "element": json.dumps(element)}
        for row in usable_responses(data_dir)
        for pos, element in enumerate(row["elements"])
    ]
    actual_df = stages.response_explode(spark, data_dir)
    assert_same_rows(
        normalize_rows(actual_df, "response_id", "pos", "element"), expected
    )


def test_catalogs_are_split_by_batch_size(spark, tmp_path):
    sizes = [0, 1, 50, 51, 101]
    catalogs = [
        make_response(n, "coins/list", [{"id": "a"}] * n, run_id=n) for n in sizes
    ]
    service = RecordedService(make_input_df(spark, "api_responses", catalogs))
    tables = Table(spark, tmp_path / "requests"), Table(spark, tmp_path / "sizes")
    requests_df = write_requests(make_crawl_runs_df(spark, *sizes), service, *tables)
    expected_batches = [
        (1, 1),
        (50, 50),
        (51, 50),
        (51, 1),
        (101, 50),
        (101, 50),
        (101, 1),
    ]
    assert values(requests_df, "run_id", "id_count") == expected_batches
    assert values(tables[1].read(), "entries") == sizes


def test_batch_size_and_cap_count_null_and_duplicate_entries(spark):
    catalog = [
        {"id": "z"},
        {"id": "a b"},
        None,
        {"id": "z"},
        {"id": "m"},
        {"id": "beyond"},
    ]
    service = RecordedService(
        make_input_df(spark, "api_responses", [make_response(1, "coins/list", catalog)])
    )
    requests_df = plan_requests(
        make_crawl_runs_df(spark, 1), service, Batching(size=2, cap=5)
    )
    assert values(requests_df, "url") == [
        f"https://coins.example/coins/markets?vs_currency=usd&ids={ids}"
        "&order=market_cap_desc&per_page=2&page=1&sparkline=False&locale=en"
        for ids in ("z,a b", "z", "m")
    ]


def test_pagination_continues_from_previous_page(spark):
    market_caps = {"a": 1.0, "b": 5.0, "c": None, "d": 5.0, "e": 0.0}
    coins = [{"gecko_id": coin, "market_cap": cap} for coin, cap in market_caps.items()]
    history_df = make_input_df(
        spark, "market_history", [coin | {"last_updated": at()} for coin in coins]
    )
    requested_rows = [coin | {"run_id": 1, "batch_no": 0} for coin in coins]
    requested_df = create_small_df(
        spark, requested_rows, "run_id bigint, batch_no int, gecko_id string"
    )
    second_page_df = get_market_pages(history_df, requested_df, page=2, page_size=2)
    assert values(second_page_df, "place", "gecko_id") == [(3, "a"), (4, "e")]


def test_rejected_catalog_records_are_stored_with_reason(service, publisher):
    assert values(crawlers.crawl_catalog(service.responses, publisher), "pos") == [1]
    assert values(
        publisher.rejects("lists").read(), "response_id", "reason", "rejected"
    ) == [
        (2, "missing_keys", '{"id":"b"}'),
        (2, "not_object", "7"),
        (3, "not_json", "<html>"),
    ]


@pytest.mark.parametrize(("legacy_atl", "atl"), [(False, 0.5), (True, -75)])
def test_market_crawl_continues_after_failed_request(
    spark, service, publisher, legacy_atl, atl
):
    published_df = crawlers.crawl_markets(
        make_crawl_runs_df(spark, 1), service, publisher, legacy_atl=legacy_atl
    )
    assert [
        json.loads(message)["atl"] for message in values(published_df, "message")
    ] == [atl]
    rejects = values(publisher.rejects("markets").read(), "batch_no", "reason")
    assert rejects == [(0, "not_object"), (1, "unanswered")]


def test_responses_round_trip_through_files(spark, service, tmp_path):
    files_df = service.responses.select(
        response_file_path().alias("file_path"),
        F.col("body").cast("binary").alias("content"),
    )
    assert Folder(str(tmp_path)).save_all(files_df) == len(RESPONSES)
    (tmp_path / "notes.txt").write_text("no response")
    actual_df = read_response_files(spark, str(tmp_path))
    assert_same_rows(actual_df.drop("fetched_at"), service.responses.drop("fetched_at"))


class FailAfterWriteSink(Table):
    """Sink that raises ``OSError`` after a successful write on its first ``failures`` appends."""

    failures = 1

    def append(self, df, label=""):
        result = super().append(df, label)
        if self.failures:
            self.failures -= 1
            raise OSError("connection lost")
        return result


def test_failed_step_is_retried_without_duplicates(
    spark, service, publisher, tmp_path, monkeypatch
):
    delays = []
    monkeypatch.setattr(refresh, "sleep", delays.append)
    tables = {topic: FailAfterWriteSink(spark, tmp_path / topic) for topic in TOPICS}
    Refresh(service, publisher).run(make_crawl_runs_df(spark, 1), tables)
    assert delays == [120, 120]
    assert [values(table.read(), "gecko_id") for table in tables.values()] == [
        ["a"],
        ["a"],
    ]


def test_refresh_can_resume_after_retries_are_exhausted(
    spark, service, publisher, tmp_path
):
    tables = {topic: FailAfterWriteSink(spark, tmp_path / topic) for topic in TOPICS}
    tables["lists"].failures = 2
    pipeline = Refresh(service, publisher, retry_seconds=0)
    with pytest.raises(OSError, match="connection lost"):
        pipeline.run(make_crawl_runs_df(spark, 1), tables)
    pipeline.run(make_crawl_runs_df(spark, 1), tables)
    assert publisher.log.read(*TOPICS).count() == 2
    assert [values(table.read(), "gecko_id") for table in tables.values()] == [
        ["a"],
        ["a"],
    ]
