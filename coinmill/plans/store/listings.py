"""Queries that reproduce the API's markets endpoint from the stored history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.operators.history import QUOTE_ORDER, get_latest_snapshots
from coinmill.operators.joins import Lookup
from coinmill.operators.latest import last_non_empty_per_key
from coinmill.operators.ranking import by_market_cap, top_n_per_group, with_row_numbers
from coinmill.plans.crawl.requests import (
    REQUEST_KEY,
    load_recorded_crawl,
    get_requested_ids,
)
from coinmill.registry import job
from coinmill.schemas import MARKET_FIELDS
from coinmill.sources.inputs import read_input

PAGE_SIZE = 50


def filter_snapshots_by_coins(history: DataFrame, coins: DataFrame) -> DataFrame:
    """Return the snapshots whose ``gecko_id`` is in ``coins``, without duplicating rows."""
    coin_lookup = Lookup(coins.select("gecko_id").distinct(), ["gecko_id"])
    matched = coin_lookup.join_to(history, spread_by=["doc_id"], how="left_semi")
    return matched.select("doc_id", *MARKET_FIELDS)


def get_market_pages(
    history: DataFrame,
    requested_ids: DataFrame,
    page: int = 1,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page of latest snapshots for each request's coins, by descending market cap."""
    value_cols = ("market_cap", "current_price", "last_updated")
    snapshot_lookup = Lookup(get_latest_snapshots(history, *value_cols), ["gecko_id"])
    distinct_ids = requested_ids.select(*REQUEST_KEY, "gecko_id").distinct()
    matched = snapshot_lookup.join_to(distinct_ids, spread_by=REQUEST_KEY)
    return (
        top_n_per_group(matched, REQUEST_KEY, by_market_cap(), page * page_size)
        .filter(F.col("place") > (page - 1) * page_size)
        .select(*REQUEST_KEY, "place", "gecko_id", *value_cols)
    )


def list_by_market_cap(history: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Rank all coins by latest market cap, adding the rank (``place``) and ``page_no``."""
    value_cols = ("name", "market_cap", "current_price", "market_cap_rank")
    ranked = with_row_numbers(
        get_latest_snapshots(history, *value_cols), [], by_market_cap()
    )
    page_no = F.ceil(F.col("place") / page_size)
    return ranked.select("gecko_id", "place", page_no.alias("page_no"), *value_cols)


def coalesce_latest_values(history: DataFrame) -> DataFrame:
    """Return one record per coin with the latest non-null, non-empty value of each field."""
    snapshots_with_id = history.filter(F.col("gecko_id").isNotNull())
    return last_non_empty_per_key(
        snapshots_with_id, ["gecko_id"], QUOTE_ORDER, MARKET_FIELDS
    )


@job
def markets_for_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the stored snapshots to coins that the crawls still request."""
    history = read_input(spark, data_dir, "market_history")
    return filter_snapshots_by_coins(
        history, get_requested_ids(*load_recorded_crawl(spark, data_dir))
    )


@job
def batch_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market request's top 50 coins by market cap from the stored history."""
    history = read_input(spark, data_dir, "market_history")
    return get_market_pages(
        history, get_requested_ids(*load_recorded_crawl(spark, data_dir))
    )


@job
def market_cap_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all coins by latest market cap and paginate them, 50 per page."""
    return list_by_market_cap(read_input(spark, data_dir, "market_history"))


@job
def first_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one consolidated record per coin from the latest non-empty value of each field."""
    return coalesce_latest_values(read_input(spark, data_dir, "market_history"))
