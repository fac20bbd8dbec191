"""Build batched market requests from each run's catalog."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.operators.responses import element_id, get_latest_usable_responses, usable
from coinmill.registry import job
from coinmill.schemas import CATALOG_ENDPOINT
from coinmill.sources.inputs import read_input
from coinmill.sources.services import RecordedService, Service, filter_catalog_responses
from coinmill.sources.tables import Table

logger = logging.getLogger(__name__)

REQUEST_KEY = ("run_id", "batch_no")
HEAD_ENTRIES = 100

# The URL parts before and after the comma-separated coin ids, relative to the service's base URL.
MARKET_URL_PREFIX = "coins/markets?vs_currency=usd&ids="
MARKET_URL_SUFFIX = (
    "&order=market_cap_desc&per_page={size}&page=1&sparkline=False&locale=en"
)


@dataclass(frozen=True)
class Batching:
    """Batch settings: ``size`` catalog entries per request, limited to the first ``cap`` if set."""

    size: int = 50
    cap: int | None = None

    def __post_init__(self) -> None:
        if self.size < 1:
            raise ValueError(f"a batch needs room for at least one id, not {self.size}")


def extract_catalog_ids(catalogs: DataFrame) -> DataFrame:
    """Return the ``ids`` of each run's latest usable catalog, with null for entries without one."""
    latest = get_latest_usable_responses(catalogs, ["run_id"], keep=element_id)
    return latest.select("run_id", F.col("elements").alias("ids"))


def assign_batches(id_lists: DataFrame, batching: Batching = Batching()) -> DataFrame:
    """Return one row per id with its ``pos`` and ``batch_no``. Null ids leave gaps in ``pos``."""
    ids = F.col("ids") if batching.cap is None else F.slice("ids", 1, batching.cap)
    entries = id_lists.select("run_id", F.posexplode(ids).alias("pos", "gecko_id"))
    batch_no = F.floor(F.col("pos") / batching.size).cast("int")
    return entries.filter(F.col("gecko_id").isNotNull()).select(
        "run_id", "pos", batch_no.alias("batch_no"), "gecko_id"
    )


def collect_ordered_ids() -> Column:
    """Aggregate a group of entries from one catalog into an array of ids in catalog order."""
    return F.sort_array(F.collect_list(F.struct("pos", "gecko_id")))["gecko_id"]


def group_ids_by_batch(entries: DataFrame) -> DataFrame:
    """Return one row per batch with ``ids`` in catalog order. The batch size bounds each list."""
    return entries.groupBy(*REQUEST_KEY).agg(
        F.count("*").cast("int").alias("id_count"),
        F.array_join(collect_ordered_ids(), ",").alias("ids"),
    )


def market_url(batching: Batching = Batching()) -> Column:
    """Build the URL that requests all ``ids`` from ``base_url`` in a single page."""
    suffix = MARKET_URL_SUFFIX.format(size=batching.size)
    return F.concat("base_url", F.lit(MARKET_URL_PREFIX), "ids", F.lit(suffix))


def build_market_requests(
    runs: DataFrame, id_lists: DataFrame, batching: Batching = Batching()
) -> DataFrame:
    """Build the market requests for ``runs`` from their catalog ids."""
    batches = group_ids_by_batch(assign_batches(id_lists, batching))
    return batches.join(runs.select("run_id", "base_url"), "run_id").select(
        *REQUEST_KEY, "id_count", "ids", market_url(batching).alias("url")
    )


def plan_requests(
    runs: DataFrame, service: Service, batching: Batching = Batching()
) -> DataFrame:
    """Fetch each run's catalog from the service and split it into market requests."""
    return build_market_requests(
        runs, extract_catalog_ids(service.catalogs(runs, "markets")), batching
    )


def write_requests(
    runs: DataFrame,
    service: Service,
    requests: Table,
    catalog_sizes: Table,
    batching: Batching = Batching(),
) -> DataFrame:
    """Write the request table and a table of each catalog's ids and number of ``entries``."""
    id_lists = extract_catalog_ids(service.catalogs(runs, "markets"))
    ids_with_counts = catalog_sizes.replace(
        id_lists.withColumn("entries", F.size("ids"))
    )
    logger.info("the number of entries in each catalog is in %s", catalog_sizes.path)
    return requests.replace(build_market_requests(runs, ids_with_counts, batching))


def get_requested_ids(
    runs: DataFrame, service: Service, batching: Batching = Batching()
) -> DataFrame:
    """Return every id requested by ``runs``, with its position and batch number."""
    id_lists = extract_catalog_ids(service.catalogs(runs, "markets")).join(
        runs, "run_id", "left_semi"
    )
    return assign_batches(id_lists, batching)


def count_entries(responses: DataFrame) -> DataFrame:
    """Count the entries, non-null ids and distinct ids in each usable catalog response."""
    catalogs = usable(responses.filter(F.col("endpoint") == CATALOG_ENDPOINT))
    return catalogs.withColumn(
        "ids", F.array_compact(F.transform("elements", element_id))
    ).select(
        "response_id",
        "run_id",
        "crawler",
        F.size("elements").alias("entries"),
        F.size("ids").alias("with_id"),
        F.size(F.array_distinct("ids")).alias("distinct_ids"),
    )


def load_recorded_crawl(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, RecordedService]:
    """Return the runs in ``data_dir`` and a service that replays their responses."""
    responses = read_input(spark, data_dir, "api_responses")
    return read_input(spark, data_dir, "crawl_runs"), RecordedService(responses)


def load_recorded_catalog_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `extract_catalog_ids` to the markets crawler's catalogs recorded in ``data_dir``."""
    return extract_catalog_ids(
        filter_catalog_responses(
            read_input(spark, data_dir, "api_responses"), "markets"
        )
    )


@job
def market_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each run's catalog into batches of 50 ids and build the request URL of each batch."""
    targets = Table.scratch(spark, "requests"), Table.scratch(spark, "catalog-sizes")
    return write_requests(*load_recorded_crawl(spark, data_dir), *targets)


@job
def catalog_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the first 100 catalog entries of each run, as requested by a capped crawl."""
    return assign_batches(
        load_recorded_catalog_ids(spark, data_dir), Batching(cap=HEAD_ENTRIES)
    )


@job
def catalog_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries of every fetched catalog, to size a crawl and detect drops in volume."""
    return count_entries(read_input(spark, data_dir, "api_responses"))
