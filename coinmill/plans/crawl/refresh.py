"""End-to-end pipeline: check health, crawl catalog and markets, publish, and load both tables."""

import logging
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import count, islice
from time import sleep
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.operators.joins import Lookup
from coinmill.operators.messages import decode_message_value
from coinmill.plans.crawl.crawlers import Publisher, crawl_catalog, crawl_markets
from coinmill.plans.crawl.gate import HealthGatedService, healthy_run_ids
from coinmill.plans.crawl.requests import Batching, load_recorded_crawl
from coinmill.plans.ingest.loads import load_topic
from coinmill.registry import job
from coinmill.runtime import run_concurrently
from coinmill.schemas import LISTS_TOPIC, MARKETS_TOPIC, TOPICS
from coinmill.sources.services import Service
from coinmill.sources.stores import Store
from coinmill.sources.tables import Table

logger = logging.getLogger(__name__)

T = TypeVar("T")


@dataclass(frozen=True)
class Crawled:
    """Runs ``admitted`` or ``refused`` by the health check, and rows ``published`` per topic."""

    admitted: DataFrame
    refused: DataFrame
    published: Mapping[str, DataFrame]


@dataclass(frozen=True)
class Refresh:
    """Runs one refresh from ``service`` through the publisher's log into the target tables.

    A failed step is retried up to ``retries`` times. All writes are labelled with ``refresh_id``,
    so retries and restarts with the same id are idempotent.
    """

    service: Service
    publisher: Publisher
    batching: Batching = Batching()
    legacy_atl: bool = False
    retries: int = 1
    retry_seconds: float = 120
    refresh_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    def crawl(self, runs: DataFrame) -> Crawled:
        """Crawl each run as soon as it is healthy, so an unavailable source cannot block others."""
        runs_per_poll, messages_per_poll = [], []
        for gated_service in self._admissions(runs):
            crawl_tasks = [
                partial(self._crawl_step, topic, gated_service) for topic in TOPICS
            ]
            messages_per_poll.append(run_concurrently(runs.sparkSession, *crawl_tasks))
            runs_per_poll.append(gated_service.runs.rows)
        healthy_runs = reduce(DataFrame.union, runs_per_poll)
        published = {
            topic: reduce(DataFrame.union, dfs)
            for topic, dfs in zip(TOPICS, zip(*messages_per_poll))
        }
        return Crawled(
            healthy_runs,
            runs.join(healthy_runs.select("run_id"), "run_id", "left_anti"),
            published,
        )

    def run(self, runs: DataFrame, targets: Mapping[str, Store]) -> Crawled:
        """Crawl, then append each topic to its target. Blocks until both loads complete.

        Each load reads the whole topic, so use a new log for every refresh. With a persistent log,
        call `crawl` and let `coinmill.streaming.ingest` consume the new messages.
        """

        def load(topic: str) -> None:
            log, target = self.publisher.log, targets[topic]
            self._step(
                f"load of {topic}", load_topic, log, topic, target, self.refresh_id
            )

        crawl_result = self.crawl(runs)
        run_concurrently(runs.sparkSession, *[partial(load, topic) for topic in TOPICS])
        return crawl_result

    def _admissions(self, runs: DataFrame) -> Iterator[HealthGatedService]:
        """Yield a gated service for the first poll and for each later poll with healthy runs."""
        polls = self.service.waves(runs)

        def poll_health(poll_index: int) -> HealthGatedService | None:
            nonlocal polls
            # If this poll fails, the retry replays the earlier polls and then repeats this one.
            active_polls, polls = polls, islice(
                self.service.waves(runs), poll_index, None
            )
            pings, service = next(active_polls, (None, None))
            if pings is None:
                return None
            healthy_runs = Lookup(
                runs.join(healthy_run_ids(pings), "run_id"), ["run_id"]
            )
            polls = active_polls
            return HealthGatedService(
                healthy_runs, service, f"{self.refresh_id}.{poll_index}"
            )

        for poll_index in count():
            if not (gated_service := self._step("ping", poll_health, poll_index)):
                return
            if poll_index == 0 or not gated_service.runs.is_empty:
                yield gated_service

    def _crawl_step(self, topic: str, gated_service: HealthGatedService) -> DataFrame:
        crawl = self._crawl_catalog if topic == LISTS_TOPIC else self._crawl_markets
        return self._step(f"crawl of {topic}", crawl, gated_service)

    def _crawl_catalog(self, gated_service: HealthGatedService) -> DataFrame:
        responses = gated_service.catalogs(gated_service.runs.rows, "lists")
        return crawl_catalog(responses, self.publisher, gated_service.label)

    def _crawl_markets(self, gated_service: HealthGatedService) -> DataFrame:
        return crawl_markets(
            gated_service.runs.rows,
            gated_service,
            self.publisher,
            gated_service.label,
            batching=self.batching,
            legacy_atl=self.legacy_atl,
        )

    def _step(self, name: str, action: Callable[..., T], *args: object) -> T:
        for _ in range(self.retries):
            try:
                return action(*args)
            except Exception:
                logger.exception(
                    "%s failed; trying again in %g seconds", name, self.retry_seconds
                )
                sleep(self.retry_seconds)
        return action(*args)


@job
def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from health check to table load, and return the union of both tables."""
    runs, service = load_recorded_crawl(spark, data_dir)
    tables = {topic: Table.scratch(spark, topic) for topic in TOPICS}
    Refresh(service, Publisher.scratch(spark)).run(runs, tables)
    rows_by_topic = {
        topic: table.read().select(F.lit(topic).alias("dataset"), "*")
        for topic, table in tables.items()
    }
    return rows_by_topic[MARKETS_TOPIC].unionByName(
        rows_by_topic[LISTS_TOPIC], allowMissingColumns=True
    )


@job
def log_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the healthy runs into a new log, and return the messages a consumer would receive."""
    runs, service = load_recorded_crawl(spark, data_dir)
    publisher = Publisher.scratch(spark)
    Refresh(service, publisher).crawl(runs)
    return publisher.log.read(*TOPICS).select(
        "topic", "msg_key", decode_message_value().alias("message")
    )
