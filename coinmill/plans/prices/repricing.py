"""Conversion of market history from US dollars to a base coin."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.functions.times import add_hours
from coinmill.operators.history import QUOTE_KEY, quotes
from coinmill.operators.series import as_of_join
from coinmill.registry import job
from coinmill.runtime import materialize_as_parquet
from coinmill.sources.inputs import read_input
from coinmill.sources.tables import Table

MAX_BASE_AGE_HOURS = 24

_REPRICED_COLUMNS = {
    "price_in_base": "current_price",
    "cap_in_base": "market_cap",
    "volume_in_base": "total_volume",
}


def reprice(history: DataFrame, base_id: str | None = None) -> DataFrame:
    """Divide each quote's price, market cap and volume by the base coin's as-of price.

    The base coin defaults to the one with the most quotes. Quotes with no base price in the
    trailing 24 hours are kept, with nulls. All quotes share one join key, so the as-of join splits
    the base series into balanced time ranges.
    """
    ticks = materialize_as_parquet(quotes(history, "market_cap", "total_volume"))
    if base_id is None:
        most_quoted = (
            ticks.groupBy("gecko_id")
            .count()
            .orderBy(F.desc("count"), "gecko_id")
            .first()
        )
        base_id = most_quoted and most_quoted.gecko_id
    ticks = ticks.withColumn("base_id", F.lit(base_id).cast("string"))
    joined = as_of_join(
        ticks,
        "last_updated",
        ticks.filter(F.col("gecko_id") == F.col("base_id")),
        ["last_updated", "current_price"],
        key=["base_id"],
        spread_by=["gecko_id"],
    )
    is_fresh = F.col("entry.last_updated") >= add_hours(
        "last_updated", -MAX_BASE_AGE_HOURS
    )
    base = F.when(is_fresh, F.col("entry"))
    return joined.select(
        *QUOTE_KEY,
        "base_id",
        base["last_updated"].alias("base_at"),
        base["current_price"].alias("base_price"),
        *[
            (F.col(source) / base["current_price"]).alias(name)
            for name, source in _REPRICED_COLUMNS.items()
        ],
    )


@job
def cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice the whole history in units of the most quoted coin, without crawling it again."""
    repriced = reprice(read_input(spark, data_dir, "market_history"))
    return Table.scratch(spark, "cross-rates").replace(repriced)
