"""Catalog change history and reconciliation with the market history."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from coinmill.functions.catalog import comparable_entry
from coinmill.functions.json_text import is_object, parse_object
from coinmill.operators.latest import last_per_key
from coinmill.operators.responses import explode_elements, get_latest_usable_responses
from coinmill.operators.series import (
    Series,
    as_of_join,
    with_bounded_window,
    with_lag,
    with_running_aggregates,
)
from coinmill.registry import job
from coinmill.runtime import materialize
from coinmill.schemas import CATALOG_FIELDS, service_fields
from coinmill.sources.inputs import read_input
from coinmill.sources.services import filter_catalog_responses
from coinmill.sources.tables import Table

_TRACKED_COLUMNS = ("symbol", "name", "platforms")


def build_entry_versions(catalog: DataFrame) -> DataFrame:
    """Build SCD Type 2 history, collapsing a coin's consecutive unchanged loads into one row."""

    def build_change_columns(window: WindowSpec) -> dict[str, Column]:
        is_unchanged = comparable_entry().eqNullSafe(
            F.lag(comparable_entry()).over(window)
        )
        return {
            "starts": (~is_unchanged).cast("int"),
            "next_load": F.lead("loaded_at").over(window),
        }

    valid_entries = catalog.filter(F.col("gecko_id").isNotNull())
    deduplicated = last_per_key(
        valid_entries, ["gecko_id", "loaded_at"], ["doc_id"], _TRACKED_COLUMNS
    )
    series = Series(catalog, ["gecko_id"], ["loaded_at"])
    flagged = with_bounded_window(
        deduplicated, series, build_change_columns, before=1, after=1
    )
    # From here on, only the first load of each version keeps the tracked values.
    content = F.when(F.col("starts") == 1, F.struct(*_TRACKED_COLUMNS))
    pruned = materialize(flagged.withColumn("content", content).drop(*_TRACKED_COLUMNS))
    running_counts = with_running_aggregates(
        pruned, series, earlier={"begun": (F.sum, F.col("starts"))}
    )
    version_no = (F.zeroifnull("begun") + F.col("starts")).cast("int")
    return (
        running_counts.groupBy("gecko_id", version_no.alias("version_no"))
        .agg(
            F.any_value("content", ignoreNulls=True).alias("content"),
            F.min("loaded_at").alias("valid_from"),
            F.max_by("next_load", "loaded_at").alias("valid_to"),
            F.count("*").alias("loads"),
        )
        .select(
            "gecko_id", "version_no", "content.*", "valid_from", "valid_to", "loads"
        )
    )


def _pair_consecutive_runs(runs: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Return ``(run_id, previous_run_id)`` for each source's consecutive runs with a catalog."""
    source_series = Series(runs, ["base_url"], ["started_at", "run_id"])
    runs_with_catalog = runs.join(catalogs, "run_id", "left_semi")
    run_pairs = with_lag(runs_with_catalog, source_series, previous_run_id="run_id")
    return run_pairs.select("run_id", "previous_run_id").dropna()


def diff_catalog_runs(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the coins listed, delisted or changed between consecutive catalogs of each source."""
    catalogs = materialize(
        get_latest_usable_responses(
            filter_catalog_responses(responses, "lists"), ["run_id"]
        )
    )
    run_pairs = _pair_consecutive_runs(runs, catalogs)
    sides = run_pairs.withColumn(
        "side", F.explode(F.array("previous_run_id", "run_id"))
    )
    elements = explode_elements(
        sides.join(catalogs.withColumnRenamed("run_id", "side"), "side"), *sides.columns
    )
    element = F.col("element")
    parsed = F.inline(F.array(parse_object(element, service_fields(CATALOG_FIELDS))))
    entries = elements.filter(is_object(element)).select(*sides.columns, "pos", parsed)

    def get_first_entry(run_id_col: str) -> Column:
        return F.min_by(
            comparable_entry(), F.when(F.col("side") == F.col(run_id_col), F.col("pos"))
        )

    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "listed")
        .when(new.isNull(), "delisted")
        .otherwise("changed")
    )
    return (
        entries.filter(F.col("id").isNotNull())
        .groupBy("run_id", F.col("id").alias("gecko_id"), "previous_run_id")
        .agg(
            get_first_entry("previous_run_id").alias("old"),
            get_first_entry("run_id").alias("new"),
        )
        .filter(~old.eqNullSafe(new))
        .withColumns(
            {
                "change_kind": change_kind,
                "old_name": old["name"],
                "new_name": new["name"],
            }
        )
        .drop("old", "new")
    )


def join_catalog_as_of(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join each stored snapshot to its catalog entry as of the quote time."""
    snapshots = history.select("doc_id", "gecko_id", "last_updated", "current_price")
    joined = as_of_join(
        snapshots,
        "last_updated",
        catalog.withColumn("platform_count", F.array_size(F.map_keys("platforms"))),
        ["loaded_at", "doc_id", "symbol", "name", "platform_count"],
        key=["gecko_id"],
        spread_by=["doc_id"],
    )
    catalog_columns = [
        F.col("entry")[name].alias(f"catalog_{name}")
        for name in ("doc_id", "symbol", "name")
    ]
    return joined.select(*snapshots.columns, *catalog_columns, "entry.platform_count")


def reconcile_catalog_with_history(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare each coin's row counts and timestamps in the catalog and the market history."""
    catalog_stats = (
        catalog.filter(F.col("gecko_id").isNotNull())
        .groupBy("gecko_id")
        .agg(
            F.count("*").alias("catalog_rows"),
            F.min("loaded_at").alias("first_listed_at"),
            F.max("loaded_at").alias("last_listed_at"),
        )
    )
    market_stats = (
        history.filter(F.col("gecko_id").isNotNull())
        .groupBy("gecko_id")
        .agg(
            F.count("*").alias("market_rows"),
            F.max("last_updated").alias("last_quote_at"),
        )
    )
    coverage = (
        F.when(F.col("market_rows").isNull(), "catalog_only")
        .when(F.col("catalog_rows").isNull(), "markets_only")
        .otherwise("both")
    )
    return catalog_stats.join(market_stats, "gecko_id", "full").select(
        "gecko_id",
        F.zeroifnull("catalog_rows").alias("catalog_rows"),
        F.zeroifnull("market_rows").alias("market_rows"),
        "first_listed_at",
        "last_listed_at",
        "last_quote_at",
        coverage.alias("coverage"),
    )


@job
def catalog_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse repeated catalog loads into per-coin versions with validity intervals."""
    versions = build_entry_versions(read_input(spark, data_dir, "catalog_history"))
    return Table.scratch(spark, "catalog-versions").replace(versions)


@job
def catalog_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the coins listed, delisted or changed between consecutive crawls of a source."""
    runs = read_input(spark, data_dir, "crawl_runs")
    return diff_catalog_runs(runs, read_input(spark, data_dir, "api_responses"))


@job
def markets_with_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stored snapshot with its catalog entry as of the quote time."""
    history = read_input(spark, data_dir, "market_history")
    return join_catalog_as_of(history, read_input(spark, data_dir, "catalog_history"))


@job
def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each coin appears in the catalog, the market history, or both."""
    history = read_input(spark, data_dir, "market_history")
    return reconcile_catalog_with_history(
        history, read_input(spark, data_dir, "catalog_history")
    )
