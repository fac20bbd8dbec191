"""Market-cap-weighted indexes and per-coin betas."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinmill.functions.numbers import (
    positive_or_null,
    is_positive,
    relative_change,
    varies,
)
from coinmill.operators.history import (
    COIN_DAY_KEY,
    get_daily_closes,
    previous_day_value,
)
from coinmill.operators.joins import Lookup
from coinmill.operators.ranking import top_n_per_group
from coinmill.registry import job
from coinmill.runtime import materialize
from coinmill.sources.inputs import read_input

BASE_LEVEL = 1000
MIN_BETA_DAYS = 10


def _compute_coin_returns(history: DataFrame) -> DataFrame:
    """Compute ``daily_return`` for each close, and ``weight`` for that day's index constituents."""
    return get_daily_closes(history, "market_cap").select(
        *COIN_DAY_KEY,
        relative_change("close_price", previous_day_value("close_price")).alias(
            "daily_return"
        ),
        previous_day_value(positive_or_null("market_cap")).alias("weight"),
    )


def _compute_index_returns(returns: DataFrame) -> DataFrame:
    weighted_mean = F.sum(F.col("weight") * F.col("daily_return")) / F.sum("weight")
    return returns.groupBy("utc_day").agg(
        F.count("weight").alias("members"),
        F.zeroifnull(weighted_mean).alias("index_return"),
    )


def build_chained_index(history: DataFrame) -> DataFrame:
    """Compute the daily index return and level, weighted by the previous day's market caps."""
    # An unpartitioned window is safe here because there is only one row per day.
    growth = F.product(1 + F.col("index_return")).over(Window.orderBy("utc_day"))
    return _compute_index_returns(_compute_coin_returns(history)).withColumn(
        "index_level", BASE_LEVEL * growth
    )


def compute_index_betas(history: DataFrame) -> DataFrame:
    """Regress each coin's returns on index returns (OLS) to get beta, alpha and correlation."""
    returns = materialize(
        _compute_coin_returns(history).filter(F.col("daily_return").isNotNull())
    )
    index_lookup = Lookup(
        _compute_index_returns(returns).filter(F.col("members") > 0), ["utc_day"]
    )
    coin_col = "daily_return"
    index_col = "index_return"
    correlation = F.try_divide(
        F.covar_pop(coin_col, index_col),
        F.stddev_pop(coin_col) * F.stddev_pop(index_col),
    )
    return (
        index_lookup.join_to(returns, spread_by=["gecko_id"])
        .groupBy("gecko_id")
        .agg(
            F.count("*").cast("int").alias("days_used"),
            F.when(varies(index_col), F.regr_slope(coin_col, index_col)).alias("beta"),
            F.when(varies(index_col), F.regr_intercept(coin_col, index_col)).alias(
                "alpha"
            ),
            F.when(varies(index_col) & varies(coin_col), correlation).alias(
                "correlation"
            ),
        )
        .filter(F.col("days_used") >= MIN_BETA_DAYS)
    )


def compute_capped_weights(history: DataFrame, max_weight: float = 0.05) -> DataFrame:
    """Compute daily market cap weights, redistributing any excess over ``max_weight``.

    Capping the ``k`` largest coins leaves ``1 - k * max_weight`` for the rest, pro rata by market
    cap. Iterative capping converges to the ``k`` that maximizes their weight per unit of market
    cap. At most ``1 / max_weight`` coins can be capped, so ``k`` can be derived without iteration
    from the day's largest market caps and the sum of the others. Days with at most that many coins
    use equal weights.
    """
    max_capped = int(1 / max_weight)
    cap = F.col("market_cap")
    closes = materialize(
        get_daily_closes(history, "market_cap")
        .filter(is_positive(cap))
        .drop("close_price")
    )
    largest_by_day = top_n_per_group(
        closes, ["utc_day"], [cap.desc()], max_capped
    ).groupBy("utc_day")
    top_caps = F.sort_array(F.collect_list(cap), asc=False)
    top_caps_lookup = Lookup(largest_by_day.agg(top_caps.alias("head")), ["utc_day"])

    # Sum the remaining caps directly: subtracting a huge cap from the total would lose precision.
    min_top_cap = F.element_at("head", -1)
    tied_tail_sum = (F.count_if(cap >= min_top_cap) - max_capped) * F.max(min_top_cap)
    tail_sum = F.sum(F.when(cap < min_top_cap, cap).otherwise(0)) + tied_tail_sum
    daily_totals = (
        top_caps_lookup.join_to(closes, spread_by=["gecko_id"])
        .groupBy("utc_day")
        .agg(
            F.count("*").alias("coins"),
            F.sum(cap).alias("total"),
            tail_sum.alias("tail"),
        )
    )

    def weight_per_cap(_: Column, num_capped: Column) -> Column:
        uncapped_sum = F.aggregate(
            F.slice("head", num_capped + 1, max_capped), "tail", lambda acc, x: acc + x
        )
        return F.try_divide(1 - num_capped * max_weight, uncapped_sum)

    scale_factors = daily_totals.join(top_caps_lookup.rows, "utc_day").select(
        "utc_day",
        "coins",
        "total",
        F.array_max(F.transform("head", weight_per_cap)).alias("scale"),
    )
    weight = F.when(F.col("coins") <= max_capped, 1 / F.col("coins")).otherwise(
        F.least(F.lit(max_weight), cap * F.col("scale"))
    )
    raw_weight = (cap / F.col("total")).alias("raw_weight")
    joined = Lookup(scale_factors, ["utc_day"]).join_to(closes, spread_by=["gecko_id"])
    return joined.select("utc_day", "gecko_id", cap, raw_weight, weight.alias("weight"))


@job
def cap_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a chain-linked daily market index weighted by the previous day's market caps."""
    return build_chained_index(read_input(spark, data_dir, "market_history"))


@job
def market_betas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's beta against the market index from daily returns."""
    return compute_index_betas(read_input(spark, data_dir, "market_history"))


@job
def capped_index_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight all coins by market cap each day, with no coin above 5 percent."""
    return compute_capped_weights(read_input(spark, data_dir, "market_history"))
