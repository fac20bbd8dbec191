"""Price consistency checks across crawled sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.functions.numbers import relative_change
from coinmill.functions.times import utc_day
from coinmill.operators.history import COIN_DAY_KEY, has_valid_price
from coinmill.operators.latest import last_per_key
from coinmill.operators.messages import decode
from coinmill.operators.responses import explode_elements
from coinmill.plans.crawl.answers import answers
from coinmill.plans.crawl.requests import (
    REQUEST_KEY,
    plan_requests,
    load_recorded_crawl,
)
from coinmill.registry import job
from coinmill.schemas import PRICE_FIELDS, service_fields
from coinmill.sources.services import Service


def fetch_source_prices(runs: DataFrame, service: Service) -> DataFrame:
    """Fetch quotes with a valid price for all requests, tagged with the source's ``base_url``."""
    requests = plan_requests(runs, service)
    responses = requests.join(runs, "run_id").join(
        answers(requests, service), list(REQUEST_KEY)
    )
    source_cols = ["base_url", *REQUEST_KEY]
    elements = explode_elements(responses, *source_cols).withColumnRenamed(
        "element", "msg_value"
    )
    quotes = decode(elements, service_fields(PRICE_FIELDS), keep=[*source_cols, "pos"])
    return quotes.withColumnRenamed("id", "gecko_id").filter(has_valid_price())


def compute_daily_spreads(prices: DataFrame) -> DataFrame:
    """Compute the spread of sources' latest prices per coin and UTC day with multiple sources."""
    latest_prices = last_per_key(
        prices.withColumn("utc_day", utc_day("last_updated")),
        [*COIN_DAY_KEY, "base_url"],
        ["last_updated", *REQUEST_KEY, "pos"],
        ["current_price"],
    )
    price_with_source = F.struct("current_price", "base_url")
    daily_ranges = latest_prices.groupBy(*COIN_DAY_KEY).agg(
        F.count("*").alias("sources"),
        F.min("current_price").alias("low_price"),
        F.min(price_with_source)["base_url"].alias("low_source"),
        F.max("current_price").alias("high_price"),
        F.max(price_with_source)["base_url"].alias("high_source"),
    )
    multi_source_ranges = daily_ranges.filter(F.col("sources") > 1)
    return multi_source_ranges.withColumn(
        "spread", relative_change("high_price", "low_price")
    )


@job
def source_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each coin's latest daily price across sources to detect a faulty feed."""
    return compute_daily_spreads(
        fetch_source_prices(*load_recorded_crawl(spark, data_dir))
    )
