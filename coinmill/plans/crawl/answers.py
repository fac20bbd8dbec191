"""Matching of market requests to service responses."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.functions.json_text import is_array
from coinmill.operators.responses import (
    element_id,
    get_latest_usable_responses,
    transport_error_reason,
)
from coinmill.plans.crawl.requests import (
    REQUEST_KEY,
    plan_requests,
    load_recorded_crawl,
    get_requested_ids,
)
from coinmill.registry import job
from coinmill.sources.services import Service
from coinmill.sources.tables import Table


def _fetch_attempts(requests: DataFrame, service: Service) -> DataFrame:
    return service.market_pages(requests).withColumnRenamed("request_no", "batch_no")


def answers(
    requests: DataFrame,
    service: Service,
    keep: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Fetch each request's latest usable response; see `get_latest_usable_responses` for ``keep``."""
    return get_latest_usable_responses(
        _fetch_attempts(requests, service), REQUEST_KEY, keep
    )


def land_final_attempts(
    requests: DataFrame, service: Service, target: Table
) -> DataFrame:
    """Append each request to ``target`` with the status, body and ``outcome`` of its last attempt.

    Failed requests are stored as regular rows. Downstream steps read the bodies from ``target``.
    """
    final_attempts = (
        _fetch_attempts(requests, service)
        .groupBy(*REQUEST_KEY)
        .agg(
            F.count("*").cast("int").alias("attempts"),
            F.max_by("status", "response_id").alias("status"),
            F.max_by("body", "response_id").alias("body"),
        )
    )
    outcome = F.coalesce(
        F.when(F.col("attempts").isNull(), "no_answer"),
        transport_error_reason(),
        F.when(is_array(F.col("body")), "ok").otherwise("bad_body"),
    )
    return target.append(
        requests.join(final_attempts, list(REQUEST_KEY), "left").select(
            *REQUEST_KEY,
            "url",
            F.zeroifnull("attempts").alias("attempts"),
            "status",
            F.octet_length("body").cast("bigint").alias("body_bytes"),
            F.sha2("body", 256).alias("body_sha256"),
            outcome.alias("outcome"),
            "body",
        )
    )


def reconcile_requests_with_responses(runs: DataFrame, service: Service) -> DataFrame:
    """Count how often each coin was requested and returned per request, and label the outcome."""
    requested_ids = get_requested_ids(runs, service).groupBy(*REQUEST_KEY)
    responses = answers(plan_requests(runs, service), service, keep=element_id)
    # Both id arrays belong to a single request, so they are compared within that request's row.
    joined = requested_ids.agg(F.collect_list("gecko_id").alias("asked")).join(
        responses.select(*REQUEST_KEY, F.array_compact("elements").alias("answered")),
        list(REQUEST_KEY),
        "left",
    )
    exploded_ids = joined.select(
        *REQUEST_KEY,
        F.isnull("answered").alias("failed"),
        F.size("asked").alias("asked"),
        F.posexplode(F.concat("asked", F.coalesce("answered", F.array()))).alias(
            "pos", "gecko_id"
        ),
    )
    counts = exploded_ids.groupBy(*REQUEST_KEY, "gecko_id", "failed").agg(
        F.count_if(F.col("pos") < F.col("asked")).cast("int").alias("times_asked"),
        F.count_if(F.col("pos") >= F.col("asked")).cast("int").alias("times_answered"),
    )
    outcome = (
        F.when(F.col("failed"), "request_failed")
        .when(F.col("times_answered") == 0, "missing")
        .when(F.col("times_asked") == 0, "unrequested")
        .otherwise("answered")
    )
    return counts.withColumn("outcome", outcome).drop("failed")


@job
def fetch_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the response to every market request and record each outcome, including failures."""
    runs, service = load_recorded_crawl(spark, data_dir)
    target = Table.scratch(spark, "answers")
    return land_final_attempts(plan_requests(runs, service), service, target).drop(
        "body"
    )


@job
def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the coins in each request with those returned in its response."""
    return reconcile_requests_with_responses(*load_recorded_crawl(spark, data_dir))
