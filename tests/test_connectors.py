"""Tests for the HTTP, Kafka and document store connectors, with external systems stubbed.

All URLs and credentials are fake.
"""

import io
import json
import time
import urllib.error
import urllib.request

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from coinmill.operators.python_rows import create_small_df
from coinmill.operators.responses import HEALTHY_PING, PING_KEY
from coinmill.plans.crawl.crawlers import Publisher
from coinmill.plans.crawl.refresh import Refresh
from coinmill.plans.crawl.requests import Batching
from coinmill.plans.ingest.loads import load_topic
from coinmill.sources.http import Connection, Fetcher, HttpTransport
from coinmill.sources.logs import FolderLog, KafkaLog
from coinmill.sources.services import LiveService
from coinmill.sources.stores import DocumentStore
from coinmill.sources.tables import Table
from tests.support import at, make_input_df, to_records, values

KAFKA_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint,"
    " timestamp timestamp, timestampType int"
)


def test_live_crawl_polls_and_retries_without_duplicate_requests(spark, tmp_path):
    request_log = tmp_path / "calls"
    request_log.touch()

    def flaky_transport(url: str) -> tuple[int, bytes]:
        is_first_attempt = url not in request_log.read_text().split()
        with request_log.open("a") as log:
            log.write(url + "\n")
        if "down.example" in url:
            raise OSError("timed out")
        if url.endswith("ping"):
            payload = {PING_KEY: "starting" if is_first_attempt else HEALTHY_PING}
        elif "coins/list" in url:
            payload = [
                {"id": coin, "symbol": "", "name": "", "platforms": {}}
                for coin in "abc"
            ]
        elif is_first_attempt and "ids=c" in url:
            return 429, b""
        else:
            payload = [
                {"id": coin} for coin in url.split("ids=")[1].split("&")[0].split(",")
            ]
        return 200, json.dumps(payload).encode()

    sources = ["https://up.example/", "https://down.example/"]
    runs_df = make_input_df(
        spark,
        "crawl_runs",
        [{"run_id": n, "base_url": u} for n, u in enumerate(sources)],
    )
    landing_table = Table(spark, tmp_path / "responses")
    fetcher = Fetcher(flaky_transport, 1, 1000)
    service = LiveService(
        landing_table, fetcher, retry_seconds=0, polls=2, poll_seconds=0
    )
    result = Refresh(
        service, Publisher.scratch(spark), Batching(size=2), retries=0
    ).crawl(runs_df)

    assert (values(result.admitted, "run_id"), values(result.refused, "run_id")) == (
        [0],
        [1],
    )
    for messages_df in result.published.values():
        coin_ids = [
            json.loads(text)["gecko_id"] for text in values(messages_df, "message")
        ]
        assert sorted(coin_ids) == ["a", "b", "c"]
    responses = to_records(landing_table.read())
    # Two polls per source, one catalog request per crawler, two pages, and one page retry.
    assert len({row["response_id"] for row in responses}) == 4 + 2 + 2 + 1
    assert sorted(request_log.read_text().split()) == sorted(
        row["url"] for row in responses
    )
    failures = {
        (row["status"], row["error"]) for row in responses if row["run_id"] == 1
    }
    assert failures == {(None, "timed out")}


def test_polling_unhealthy_source_does_not_block_publishing(spark, tmp_path):
    def transport(url: str) -> tuple[int, bytes]:
        if "down.example" in url:
            raise OSError(
                f"{len(list(tmp_path.glob('log/commit=*')))} topics were published"
            )
        coins = [{"id": "a", "symbol": "", "name": "", "platforms": {}}]
        return (
            200,
            json.dumps(coins if "coins/" in url else {PING_KEY: HEALTHY_PING}).encode(),
        )

    sources = ["https://up.example/", "https://down.example/"]
    runs_df = make_input_df(
        spark,
        "crawl_runs",
        [{"run_id": n, "base_url": u} for n, u in enumerate(sources)],
    )
    landing_table = Table(spark, tmp_path / "responses")
    log = FolderLog(spark, str(tmp_path / "log"))
    service = LiveService(
        landing_table, Fetcher(transport, 1, 1000), polls=2, poll_seconds=0
    )
    Refresh(service, Publisher(spark, log, str(tmp_path / "crawl")), retries=0).crawl(
        runs_df
    )
    poll_errors = values(landing_table.read().filter("run_id = 1"), "error")
    assert poll_errors == ["0 topics were published", "2 topics were published"]
    assert log.read("lists", "markets").count() == 2


def test_retry_after_is_honored_per_host(monkeypatch):
    def transport(url: str):
        body = io.BytesIO()
        body.headers = {"Retry-After": "30"}
        return 429, body

    delays = []
    monkeypatch.setattr(time, "sleep", delays.append)
    connection = Connection(Fetcher(transport, connections=1, requests_per_second=0.1))
    for host in ("a", "b", "a"):
        with connection.open(f"https://{host}.example/page"):
            pass
    assert delays == pytest.approx([0, 0, 40], abs=1)


def test_fetcher_respects_rate_limit(spark):
    requests_df = create_small_df(
        spark, [{"url": str(i)} for i in range(12)], "url string"
    )
    fetcher = Fetcher(lambda url: (200, b""), connections=2, requests_per_second=10)
    timestamps = sorted(values(fetcher.fetch(requests_df), "fetched_at"))
    assert (timestamps[-1] - timestamps[0]).total_seconds() >= 0.99


def test_transport_returns_error_responses_and_rejects_non_http_urls(monkeypatch):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append((request.method, request.full_url, request.get_header("X-key")))
        raise urllib.error.HTTPError(
            request.full_url, 429, "slow", None, io.BytesIO(b"later")
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    transport = HttpTransport("POST", {"X-Key": "secret"})
    status, body = transport("https://coins.example/m?ids=a b,é#&page=1")
    assert (status, body.read()) == (429, b"later")
    assert requests == [
        ("POST", "https://coins.example/m?ids=a%20b,%C3%A9%23&page=1", "secret")
    ]
    assert "secret" not in repr(transport)
    with pytest.raises(OSError, match="not a web address"):
        transport("file:///etc/hostname")


@pytest.fixture
def handed_over(monkeypatch) -> list[dict]:
    """Capture the options passed to ``DataFrameReader`` and ``DataFrameWriter``."""
    captured_options = []

    def spy_on(cls: type) -> None:
        original_options = cls.options

        def options(self, **kwargs):
            if kwargs:
                captured_options.append(kwargs)
            return original_options(self, **kwargs)

        monkeypatch.setattr(cls, "options", options)

    spy_on(DataFrameReader)
    spy_on(DataFrameWriter)
    return captured_options


def test_loads_kafka_topic_into_document_store(spark, tmp_path, handed_over):
    broker_path = str(tmp_path / "broker")
    collection_path = str(tmp_path / "collection")
    record = {
        "value": b'{"gecko_id": "a"}',
        "topic": "lists",
        "partition": 3,
        "timestamp": at(),
    }
    records = [record | {"offset": offset} for offset in (5, 9)]
    create_small_df(spark, records, KAFKA_SCHEMA).write.parquet(broker_path)
    log = KafkaLog(
        spark, "broker.example:9092", {"path": broker_path}, connector="parquet"
    )
    uri = "mongodb://loader:secret@store.example"
    store = DocumentStore(
        uri, "coins", "lists", {"path": collection_path}, connector="parquet"
    )
    for _ in range(2):
        load_topic(log, "lists", store, label="load-1")

    read_options, *_, write_options = handed_over
    expected_options = {
        "subscribe": "lists",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    assert read_options.items() >= expected_options.items()
    assert (
        write_options.items()
        >= {"connection.uri": uri, "operationType": "replace"}.items()
    )
    assert "secret" not in repr(store)
    assert values(log.read("lists"), "msg_offset", "msg_partition") == [(5, 3), (9, 3)]
    # The second load writes the same two IDs, which a real store would upsert.
    counts_df = spark.read.parquet(collection_path).groupBy("_id", "gecko_id").count()
    assert values(counts_df, "gecko_id", "count") == [("a", 2), ("a", 2)]


def test_publishes_utf8_kafka_messages_without_keys(spark, tmp_path, handed_over):
    log = KafkaLog(
        spark, "broker.example:9092", {"path": str(tmp_path)}, connector="parquet"
    )
    messages_df = create_small_df(
        spark, [{"pos": 1, "message": "é"}], "pos int, message string"
    )
    log.publish(messages_df, "lists")
    assert handed_over[-1]["topic"] == "lists"
    assert to_records(spark.read.parquet(str(tmp_path))) == [{"value": "é".encode()}]
