"""Quote-level event detection: new price highs and lows, and supply jumps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.functions.numbers import is_positive, relative_change
from coinmill.functions.times import days_between
from coinmill.operators.history import QUOTE_KEY, has_quote_key, quotes
from coinmill.operators.latest import last_per_key
from coinmill.operators.series import quote_series, with_lag, with_running_aggregates
from coinmill.registry import job
from coinmill.sources.inputs import read_input


def find_new_highs_and_lows(history: DataFrame) -> DataFrame:
    """Return quotes that set a new high or low for their coin, with the previous high or low."""
    price = F.col("current_price")
    time = F.col("last_updated")
    # Break price ties by earliest timestamp, which requires negating it when taking the maximum.
    high = F.struct(price, (-F.unix_micros(time)).alias("seniority"), time)
    low = F.struct(price, F.unix_micros(time).alias("seniority"), time)
    aggregates = {"high": (F.max, high), "low": (F.min, low)}
    ticks = with_running_aggregates(
        quotes(history), quote_series(history), earlier=aggregates
    )
    is_high = price > F.col("high.current_price")
    is_low = price < F.col("low.current_price")
    previous_extreme = F.when(is_high, F.col("high")).otherwise(F.col("low"))
    return ticks.filter(is_high | is_low).select(
        *QUOTE_KEY,
        F.when(is_high, "high").otherwise("low").alias("record_kind"),
        price,
        previous_extreme["current_price"].alias("previous_record"),
        previous_extreme["last_updated"].alias("previous_record_at"),
        days_between(previous_extreme["last_updated"], time).alias("days_since_record"),
    )


def find_supply_jumps(history: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Find relative changes beyond ``threshold`` between a coin's consecutive valid supply values."""
    valid_rows = history.filter(has_quote_key() & is_positive("circulating_supply"))
    supplies = valid_rows.withColumn(
        "new_supply", F.col("circulating_supply").cast("double")
    )
    lagged = with_lag(
        last_per_key(supplies, QUOTE_KEY, ["doc_id"], ["new_supply"]),
        quote_series(history),
        previous_at="last_updated",
        old_supply="new_supply",
    )
    change = relative_change("new_supply", "old_supply")
    return lagged.filter(F.abs(change) > threshold).select(
        *QUOTE_KEY,
        "previous_at",
        "old_supply",
        "new_supply",
        change.alias("change_share"),
        F.when(change > 0, "unlock").otherwise("burn").alias("change_kind"),
    )


@job
def record_price_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every quote that set a new high or low for its coin within the stored history."""
    return find_new_highs_and_lows(read_input(spark, data_dir, "market_history"))


@job
def supply_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect unlocks and burns: jumps of more than 5 percent in a coin's circulating supply."""
    return find_supply_jumps(read_input(spark, data_dir, "market_history"))
