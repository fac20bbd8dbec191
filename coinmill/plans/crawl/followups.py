"""Post-crawl jobs: funnel metrics per run and retry requests for missing quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.operators.responses import WHOLE_RESPONSE, element_id
from coinmill.plans.crawl.answers import answers
from coinmill.plans.crawl.crawlers import catalog_findings, fetch_market_results
from coinmill.plans.crawl.gate import healthy_run_ids
from coinmill.plans.crawl.requests import (
    REQUEST_KEY,
    Batching,
    assign_batches,
    extract_catalog_ids,
    collect_ordered_ids,
    plan_requests,
    load_recorded_crawl,
    build_market_requests,
)
from coinmill.registry import job
from coinmill.runtime import materialize
from coinmill.sources.services import Service


def compute_run_funnel(
    runs: DataFrame, service: Service, batching: Batching = Batching()
) -> DataFrame:
    """Return each run's health check result and its success and failure counts per crawl stage."""
    reason = F.col("reason")
    requests = materialize(plan_requests(runs, service, batching))
    entries = catalog_findings(service.catalogs(runs, "lists"))
    entry_counts = entries.groupBy("run_id").agg(
        F.count_if(reason.isNull()).alias("entries"),
        F.count_if(reason.isNotNull() & (F.col("pos") != WHOLE_RESPONSE)).alias(
            "bad_entries"
        ),
    )
    request_counts = requests.groupBy("run_id").agg(
        F.count("*").alias("requests"), F.sum("id_count").alias("ids_asked")
    )
    quotes = fetch_market_results(requests, service)
    quote_counts = quotes.groupBy("run_id").agg(
        F.count_if(reason == "unanswered").alias("failed_requests"),
        F.count_if(reason.isNull()).alias("quotes"),
    )
    healthy_runs = healthy_run_ids(service.pings(runs)).withColumn(
        "admitted", F.lit(True)
    )
    for stage_metrics in (healthy_runs, entry_counts, request_counts, quote_counts):
        runs = runs.join(stage_metrics, "run_id", "left")
    return runs.fillna(0).fillna(False)


def plan_missing_quote_requests(
    runs: DataFrame, service: Service, batching: Batching = Batching()
) -> DataFrame:
    """Rebatch the ids that each run requested but never received, numbering batches from 0."""
    id_lists = materialize(extract_catalog_ids(service.catalogs(runs, "markets")))
    requests = build_market_requests(runs, id_lists, batching)
    received_ids = (
        answers(requests, service, keep=element_id)
        .join(requests, list(REQUEST_KEY), "left_semi")
        .select("run_id", F.explode("elements").alias("gecko_id"))
    )
    missing_ids = assign_batches(id_lists, batching).join(
        received_ids, ["run_id", "gecko_id"], "left_anti"
    )
    # Each collected list is bounded by the size of the run's single catalog response.
    retry_id_lists = missing_ids.groupBy("run_id").agg(
        F.array_distinct(collect_ordered_ids()).alias("ids")
    )
    return build_market_requests(runs, retry_id_lists, batching)


@job
def crawl_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's entries, requests and quotes to show which crawl stage drops coins."""
    return compute_run_funnel(*load_recorded_crawl(spark, data_dir))


@job
def retry_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fewest requests needed to retry each run's missing quotes."""
    return plan_missing_quote_requests(*load_recorded_crawl(spark, data_dir))
