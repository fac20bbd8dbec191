"""Detection of ticker collisions and near-duplicate coin names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.functions.catalog import normalize_text
from coinmill.operators.history import get_latest_entries, get_latest_snapshots
from coinmill.operators.joins import salted_join
from coinmill.operators.near_texts import find_one_edit_pairs
from coinmill.operators.ranking import by_market_cap, with_row_numbers
from coinmill.registry import job
from coinmill.runtime import materialize
from coinmill.sources.inputs import read_input

MIN_NAME_LENGTH = 5


def find_shared_tickers(catalog: DataFrame, history: DataFrame) -> DataFrame:
    """Find coins that share a ticker, numbered by market cap within each ticker as ``place``."""
    tickers = get_latest_entries(catalog, "symbol").withColumn(
        "ticker", normalize_text("symbol")
    )
    coins = tickers.filter(F.col("ticker") != "").join(
        get_latest_snapshots(history, "market_cap"), "gecko_id", "left"
    )
    ranked = with_row_numbers(coins.drop("symbol"), ["ticker"], by_market_cap())
    return ranked.filter(F.col("group_size") > 1).select(
        "gecko_id",
        "ticker",
        F.col("group_size").alias("coins"),
        "market_cap",
        F.col("place").cast("int"),
    )


def find_similar_names(catalog: DataFrame) -> DataFrame:
    """Find coin pairs with names within edit distance 1, ignoring case and surrounding spaces.

    Matching runs on distinct names. Coins are joined back only to expand the matched pairs, and
    those joins are salted because a name shared by many coins produces many pairs.
    """
    normalized = get_latest_entries(catalog, "name").select(
        normalize_text("name").alias("text"), F.struct("gecko_id", "name").alias("coin")
    )
    coins = materialize(normalized.filter(F.length("text") >= MIN_NAME_LENGTH))
    name_counts = coins.groupBy("text").count()
    exact_matches = name_counts.filter(F.col("count") > 1).select(
        "text", F.col("text").alias("other")
    )
    matches = find_one_edit_pairs(name_counts).union(exact_matches)

    coin_matches = materialize(
        salted_join(coins, matches, ["text"], spread_by=["coin"])
    )
    pairs = salted_join(
        coin_matches, coins.toDF("other", "other_coin"), ["other"], spread_by=["coin"]
    )
    names_differ = F.col("text") != F.col("other")
    coin_a = F.least("coin", "other_coin")
    coin_b = F.greatest("coin", "other_coin")
    return pairs.filter(names_differ | (F.col("coin") < F.col("other_coin"))).select(
        coin_a["gecko_id"].alias("gecko_id_a"),
        coin_b["gecko_id"].alias("gecko_id_b"),
        coin_a["name"].alias("name_a"),
        coin_b["name"].alias("name_b"),
        names_differ.cast("int").alias("distance"),
    )


@job
def symbol_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers shared by several coins, and rank those coins by market cap."""
    catalog = read_input(spark, data_dir, "catalog_history")
    return find_shared_tickers(catalog, read_input(spark, data_dir, "market_history"))


@job
def lookalike_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coins with names at most one edit apart: possible imitations or duplicate listings."""
    return find_similar_names(read_input(spark, data_dir, "catalog_history"))
