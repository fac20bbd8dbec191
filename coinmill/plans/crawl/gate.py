"""The health check that a run must pass before it is crawled."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.operators.joins import Lookup
from coinmill.operators.responses import is_healthy_ping
from coinmill.registry import job
from coinmill.schemas import PING_ENDPOINT
from coinmill.sources.inputs import read_input
from coinmill.sources.services import Service


def healthy_run_ids(responses: DataFrame) -> DataFrame:
    """Return the distinct ``run_id`` values that have a healthy ping."""
    return responses.filter(is_healthy_ping()).select("run_id").distinct()


@dataclass(frozen=True)
class HealthGatedService:
    """Wraps ``service`` and filters its responses to ``runs``, which passed the health check."""

    runs: Lookup
    service: Service
    label: str

    def catalogs(self, runs: DataFrame, crawler: str) -> DataFrame:
        """Return `Service.catalogs` filtered to the healthy runs."""
        return self._gated(self.service.catalogs(runs, crawler))

    def market_pages(self, requests: DataFrame) -> DataFrame:
        """Return `Service.market_pages` filtered to the healthy runs."""
        return self._gated(self.service.market_pages(requests))

    def _gated(self, responses: DataFrame) -> DataFrame:
        return self.runs.join_to(responses, spread_by=["response_id"], how="left_semi")


def build_health_check_report(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each run's ping count, whether and when it passed, and its admitted response count."""
    is_ping = F.col("endpoint") == PING_ENDPOINT
    # Count non-ping responses separately to avoid reading their large bodies.
    non_ping_counts = (
        responses.filter(~is_ping).groupBy("run_id").agg(F.count("*").alias("others"))
    )
    ping_stats = (
        responses.filter(is_ping)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("pings"),
            F.min(F.when(is_healthy_ping(), F.col("fetched_at"))).alias("admitted_at"),
        )
    )
    is_healthy = F.col("admitted_at").isNotNull()
    return (
        runs.join(ping_stats, "run_id", "left")
        .join(non_ping_counts, "run_id", "left")
        .select(
            "run_id",
            F.zeroifnull("pings").alias("pings"),
            is_healthy.alias("admitted"),
            "admitted_at",
            F.zeroifnull(F.when(is_healthy, F.col("others"))).alias(
                "admitted_responses"
            ),
        )
    )


@job
def response_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each run passes the health check and how many responses are admitted."""
    runs = read_input(spark, data_dir, "crawl_runs")
    return build_health_check_report(runs, read_input(spark, data_dir, "api_responses"))
