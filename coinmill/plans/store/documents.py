"""Denormalized per-coin documents that let an application load a coin's page in a single read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.functions.metrics import snapshot_metrics
from coinmill.operators.history import get_latest_entries, get_latest_snapshots
from coinmill.plans.prices.daily import candles
from coinmill.registry import job
from coinmill.schemas import CATALOG_FIELDS, METRICS
from coinmill.sources.inputs import read_input
from coinmill.sources.tables import JsonTable

_LATEST_COLUMNS = ("last_updated", "current_price", "market_cap", "total_volume")
_CANDLE_COLUMNS = ("utc_day", "open_price", "high_price", "low_price", "close_price")


def build_documents(catalog: DataFrame, history: DataFrame) -> DataFrame:
    """Join each coin's current catalog entry, ``latest`` snapshot and daily ``candles``.

    Includes coins from either table. Missing data is null, except ``candles``, which defaults to
    an empty array. That array is bounded at one element per calendar day.
    """
    coins = (
        catalog.select("gecko_id").union(history.select("gecko_id")).dropna().distinct()
    )
    latest = (
        get_latest_snapshots(
            history, *_LATEST_COLUMNS, "circulating_supply", "ath_date", "atl_date"
        )
        .withColumns(snapshot_metrics())
        .select("gecko_id", F.struct(*_LATEST_COLUMNS, *METRICS).alias("latest"))
    )
    sorted_candles = F.sort_array(F.collect_list(F.struct(*_CANDLE_COLUMNS))).alias(
        "candles"
    )
    return (
        coins.join(get_latest_entries(catalog, *CATALOG_FIELDS), "gecko_id", "left")
        .join(latest, "gecko_id", "left")
        .join(
            candles(history).groupBy("gecko_id").agg(sorted_candles), "gecko_id", "left"
        )
        .withColumn("candles", F.coalesce("candles", F.array()))
    )


@job
def coin_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one document per coin with its catalog entry, latest snapshot and daily prices."""
    tables = (
        read_input(spark, data_dir, name)
        for name in ("catalog_history", "market_history")
    )
    return JsonTable.scratch(spark, "coin-documents").replace(build_documents(*tables))
