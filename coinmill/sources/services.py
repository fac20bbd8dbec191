"""Market data API clients for crawls: live over HTTP, or replayed from recorded responses."""

import threading
import time
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.operators.responses import has_expected_shape, is_healthy_ping
from coinmill.schemas import (
    CATALOG_ENDPOINT,
    INPUT_TABLES,
    MARKETS_ENDPOINT,
    PING_ENDPOINT,
)
from coinmill.sources.http import MAX_CONNECTIONS, Fetcher
from coinmill.sources.tables import Table

CATALOG_QUERY = "?include_platform=true"

_RESPONSE_COLUMNS = INPUT_TABLES["api_responses"].names
# <run_id>/<crawler>/<endpoint>/<response_id>[-<request_no>].json
_RESPONSE_FILE_PATTERN = (
    r"/(\d+)/(\w+)/(ping|coins/list|coins/markets)/(\d+)(?:-(\d+))?\.json\z"
)


class Service(Protocol):
    """Returns ``api_responses`` rows for a crawl's requests, one per attempt.

    Results may include responses to other requests; callers match them by run and request number.
    """

    def pings(self, runs_df: DataFrame) -> DataFrame:
        """Return the health check responses for the runs."""

    def waves(self, runs_df: DataFrame) -> Iterator[tuple[DataFrame, "Service"]]:
        """Yield each polling round's health checks and the service for the runs that passed."""

    def catalogs(self, runs_df: DataFrame, crawler: str) -> DataFrame:
        """Return each run's coin catalog responses for the given crawler."""

    def market_pages(self, requests_df: DataFrame) -> DataFrame:
        """Return the responses to market requests ``(run_id, batch_no, url)``."""


def filter_catalog_responses(df: DataFrame, crawler: str) -> DataFrame:
    """Return the catalog responses fetched by the given crawler."""
    return df.filter(
        (F.col("endpoint") == CATALOG_ENDPOINT) & (F.col("crawler") == crawler)
    )


@dataclass(frozen=True)
class RecordedService:
    """Replays previously recorded responses."""

    responses: DataFrame

    def pings(self, runs_df: DataFrame) -> DataFrame:
        return self.responses.filter(F.col("endpoint") == PING_ENDPOINT)

    def waves(self, runs_df: DataFrame) -> Iterator[tuple[DataFrame, Service]]:
        yield self.pings(runs_df), self

    def catalogs(self, runs_df: DataFrame, crawler: str) -> DataFrame:
        return filter_catalog_responses(self.responses, crawler)

    def market_pages(self, requests_df: DataFrame) -> DataFrame:
        return self.responses.filter(F.col("endpoint") == MARKETS_ENDPOINT)


@dataclass(frozen=True)
class LiveService:
    """Calls each run's ``base_url`` and writes every attempt to the ``landing`` table before use.

    Failed requests are retried as a batch after a delay, so no task idles between retries. Attempts
    are keyed by ``crawl_id``: reusing an ID reads the stored responses instead of calling the API.
    """

    landing: Table
    fetcher: Fetcher = Fetcher()
    attempts: int = 3
    retry_seconds: float = 10
    polls: int = 60
    poll_seconds: float = 60
    crawl_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    # Serializes concurrent crawlers to enforce the rate limit and keep response IDs unique.
    _turn: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False
    )

    def pings(self, runs_df: DataFrame) -> DataFrame:
        return reduce(
            DataFrame.union, (pings_df for pings_df, _ in self.waves(runs_df))
        )

    def waves(self, runs_df: DataFrame) -> Iterator[tuple[DataFrame, Service]]:
        df = _build_run_requests(runs_df, PING_ENDPOINT)
        is_healthy = is_healthy_ping()
        polls = self._call(
            df, "gate", PING_ENDPOINT, is_healthy, self.polls, self.poll_seconds
        )
        for poll_index, pings_df in enumerate(polls):
            yield pings_df, replace(self, crawl_id=f"{self.crawl_id}.{poll_index}")

    def catalogs(self, runs_df: DataFrame, crawler: str) -> DataFrame:
        requests_df = _build_run_requests(runs_df, CATALOG_ENDPOINT + CATALOG_QUERY)
        return self._call_for_data(requests_df, crawler, CATALOG_ENDPOINT)

    def market_pages(self, requests_df: DataFrame) -> DataFrame:
        df = requests_df.select("run_id", F.col("batch_no").alias("request_no"), "url")
        return self._call_for_data(df, "markets", MARKETS_ENDPOINT)

    def _call_for_data(self, df: DataFrame, crawler: str, endpoint: str) -> DataFrame:
        is_ok = F.col("status").eqNullSafe(200) & has_expected_shape()
        response_dfs = self._call(
            df, crawler, endpoint, is_ok, self.attempts, self.retry_seconds
        )
        return reduce(DataFrame.union, response_dfs)

    def _call(
        self,
        df: DataFrame,
        crawler: str,
        endpoint: str,
        is_ok: Column,
        attempts: int,
        delay: float,
    ) -> Iterator[DataFrame]:
        for attempt in range(attempts):
            if attempt:
                time.sleep(delay)
            label = f"{self.crawl_id}.{crawler}.{endpoint.replace('/', '-')}.{attempt}"
            with self._turn:
                responses_df = self.landing.append(
                    self._attempt(df, crawler, endpoint), label
                )
            yield responses_df.select(*_RESPONSE_COLUMNS)
            df = responses_df.filter(~is_ok).select(*df.columns)
            if df.isEmpty():
                break

    def _attempt(
        self, requests_df: DataFrame, crawler: str, endpoint: str
    ) -> DataFrame:
        # Each connection is one task making sequential requests, so IDs are unique and increasing.
        response_id = (
            F.unix_micros("fetched_at") * MAX_CONNECTIONS + F.spark_partition_id()
        )
        return (
            self.fetcher.fetch(requests_df)
            .withColumns(
                {
                    "response_id": response_id,
                    "crawler": F.lit(crawler),
                    "endpoint": F.lit(endpoint),
                    "body": F.make_valid_utf8(F.col("content").cast("string")),
                }
            )
            .select(*_RESPONSE_COLUMNS, "url", "error")
        )


def create_runs(
    spark: SparkSession, base_urls: Sequence[str], crawl_id: str
) -> DataFrame:
    """Create one ``crawl_runs`` row per source. Run IDs are deterministic for a ``crawl_id``."""
    unique_urls = F.lit(sorted({url.rstrip("/") + "/" for url in base_urls}))
    sources_df = spark.range(1, numPartitions=1).select(
        F.explode(unique_urls).alias("base_url")
    )
    run_id = F.shiftrightunsigned(F.xxhash64(F.lit(crawl_id), "base_url"), 1).alias(
        "run_id"
    )
    return sources_df.select(
        run_id, "base_url", F.current_timestamp().alias("started_at")
    )


def _build_run_requests(runs_df: DataFrame, path: str) -> DataFrame:
    url = F.concat("base_url", F.lit(path))
    return runs_df.select(
        "run_id", F.lit(None).cast("int").alias("request_no"), url.alias("url")
    )


def response_file_path() -> Column:
    """Build the relative path of a response body, in the layout `read_response_files` expects."""
    file_name = F.concat(F.concat_ws("-", "response_id", "request_no"), F.lit(".json"))
    return F.concat_ws("/", "run_id", "crawler", "endpoint", file_name)


def read_response_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read saved response bodies as one row per file, with status 200.

    Files are named ``<run_id>/<crawler>/<endpoint>/<response_id>.json``, with ``-<request_no>``
    after the response ID for market pages. Other files are ignored.
    """

    def extract_path_group(group: int) -> Column:
        return F.regexp_extract("path", _RESPONSE_FILE_PATTERN, group)

    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(directory)
    )
    return files_df.filter(F.col("path").rlike(_RESPONSE_FILE_PATTERN)).select(
        extract_path_group(4).cast("bigint").alias("response_id"),
        extract_path_group(1).cast("bigint").alias("run_id"),
        extract_path_group(2).alias("crawler"),
        extract_path_group(3).alias("endpoint"),
        extract_path_group(5).try_cast("int").alias("request_no"),
        F.col("modificationTime").alias("fetched_at"),
        F.lit(200).alias("status"),
        F.col("content").cast("string").alias("body"),
    )
