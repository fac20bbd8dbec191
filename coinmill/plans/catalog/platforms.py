"""Blockchain platform aggregates and graph analysis of coin contract addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.functions.catalog import extract_contracts
from coinmill.functions.numbers import positive_or_null, sum_positive
from coinmill.operators.graphs import connected_components, shortest_paths
from coinmill.operators.history import get_latest_entries, get_latest_snapshots
from coinmill.operators.joins import Lookup
from coinmill.registry import job
from coinmill.runtime import materialize
from coinmill.sources.inputs import read_input
from coinmill.sources.tables import Table


def _coin_platforms(catalog: DataFrame) -> DataFrame:
    """Return each coin with the sorted ``platforms`` on which its latest entry has a contract."""
    platform_names = F.sort_array(
        F.array_distinct(extract_contracts("platforms")["platform"])
    )
    return get_latest_entries(catalog, "platforms").withColumn(
        "platforms", platform_names
    )


def build_contract_lookup(catalog: DataFrame) -> DataFrame:
    """Return one row per current contract and coin, with the number of coins using the contract."""
    contract_key = ["platform", "address"]
    entries = get_latest_entries(catalog, "symbol", "platforms")
    coin_contracts = entries.select(
        F.inline(extract_contracts("platforms")), "gecko_id", "symbol"
    )
    counts = coin_contracts.groupBy(*contract_key).agg(F.count("*").alias("claimants"))
    shared_contracts = Lookup(counts.filter(F.col("claimants") > 1), contract_key)
    return shared_contracts.join_to(
        coin_contracts, spread_by=["gecko_id"], how="left"
    ).fillna({"claimants": 1})


def aggregate_by_platform(catalog: DataFrame, history: DataFrame) -> DataFrame:
    """Count coins and sum their latest market caps and volumes per platform.

    A coin counts in full toward each of its platforms, except in ``split_market_cap``.
    """
    latest = get_latest_snapshots(history, "last_updated", "market_cap", "total_volume")
    coins = _coin_platforms(catalog).join(latest, "gecko_id", "left")
    return (
        coins.withColumn(
            "cap_share",
            F.try_divide(positive_or_null("market_cap"), F.size("platforms")),
        )
        .withColumn("platform", F.explode("platforms"))
        .groupBy("platform")
        .agg(
            F.count("*").alias("coins"),
            F.count("last_updated").alias("quoted_coins"),
            sum_positive("market_cap").alias("total_market_cap"),
            sum_positive("total_volume").alias("total_volume"),
            sum_positive("cap_share").alias("split_market_cap"),
        )
    )


def cluster_by_shared_contracts(catalog: DataFrame) -> DataFrame:
    """Label each coin with the minimum id and size of its shared-contract connected component."""
    valid_entries = catalog.filter(F.col("gecko_id").isNotNull())
    memberships = valid_entries.select(
        F.col("gecko_id").alias("node"), F.explode(extract_contracts("platforms"))
    )
    components = materialize(
        connected_components(memberships.toDF("node", "group").distinct())
    )
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    clustered = Lookup(clusters, ["component"]).join_to(components, spread_by=["node"])
    coins = valid_entries.select("gecko_id").distinct()
    return coins.join(clustered, F.col("gecko_id") == F.col("node"), "left").select(
        "gecko_id",
        F.coalesce("cluster_id", "gecko_id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def compute_platform_distances(catalog: DataFrame) -> DataFrame:
    """Compute hop counts from the platform with the most coins, using shared coins as edges."""
    # Coins with the same platform set collapse into one hyperedge, which keeps the graph small.
    # A hyperedge's size is bounded by the number of platforms in a single catalog entry.
    memberships = materialize(
        _coin_platforms(catalog)
        .groupBy("platforms")
        .agg(F.min("gecko_id").alias("group"), F.count("*").alias("coins"))
        .withColumn("ends", F.size("platforms"))
        .select(F.explode("platforms").alias("node"), "group", "coins", "ends")
    )
    platforms = memberships.groupBy("node").agg(F.sum("coins").alias("coins"))
    hub = platforms.orderBy(F.desc("coins"), "node").limit(1)
    paths = shortest_paths(
        memberships.filter(F.col("ends") > 1).select("node", "group"), hub
    )
    return platforms.join(paths, "node", "left").select(
        F.col("node").alias("platform"),
        "coins",
        "hops",
        F.col("via").alias("via_platform"),
    )


@job
def platform_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the catalog's platform maps into a lookup table from platform and address to coin."""
    lookup = build_contract_lookup(read_input(spark, data_dir, "catalog_history"))
    return Table.scratch(spark, "platform-contracts").replace(lookup)


@job
def platform_market_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate coin count, market cap and volume per blockchain platform."""
    catalog = read_input(spark, data_dir, "catalog_history")
    return aggregate_by_platform(catalog, read_input(spark, data_dir, "market_history"))


@job
def coin_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster coin ids by shared contract addresses to track relistings and duplicates."""
    return cluster_by_shared_contracts(read_input(spark, data_dir, "catalog_history"))


@job
def platform_bridge_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hops, via shared coins, to each platform from the one with the most coins."""
    return compute_platform_distances(read_input(spark, data_dir, "catalog_history"))
