"""Backtests of the three derived metrics as predictors of next-day returns."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinmill.functions.metrics import snapshot_metrics
from coinmill.functions.numbers import is_non_negative
from coinmill.operators.history import coin_day_window, get_daily_closes
from coinmill.operators.series import Series, with_running_aggregates
from coinmill.registry import job
from coinmill.runtime import materialize
from coinmill.schemas import METRICS
from coinmill.sources.inputs import read_input

# A day-over-day price change beyond this factor is treated as a bad tick.
MAX_RATIO = 4

_METRIC_DAY_KEY = ["metric", "utc_day"]


def backtest_quintiles(history: DataFrame) -> DataFrame:
    """Bucket each day's closes into quintiles per metric and compound each quintile's mean growth.

    Ties share a quintile and are pre-aggregated so that frequent values do not cause skew. Counts
    below each value come from a distributed running sum, avoiding a single-task bottleneck.
    """
    closes = get_daily_closes(history.withColumns(snapshot_metrics()), *METRICS)
    next_close = F.max("close_price").over(coin_day_window().rangeBetween(1, 1))
    ratio = F.when(F.col("ratio").between(1 / MAX_RATIO, MAX_RATIO), F.col("ratio"))
    value_stats = materialize(
        closes.withColumn("ratio", next_close / F.col("close_price"))
        .unpivot(["utc_day", "ratio"], list(METRICS), "metric", "value")
        .filter(is_non_negative("value"))
        .groupBy(*_METRIC_DAY_KEY, "value")
        .agg(
            F.count("*").alias("coins"),
            F.count(ratio).alias("priced"),
            F.sum(ratio).alias("sum"),
        )
    )
    coin_sum = F.sum, F.col("coins")
    running_counts = with_running_aggregates(
        value_stats,
        Series(value_stats, _METRIC_DAY_KEY, ["value"]),
        {"below": coin_sum},
        {"above": coin_sum},
    )
    below = F.zeroifnull("below")
    above = F.zeroifnull("above")
    quintile = 1 + F.floor(5 * below / (below + F.col("coins") + above)).cast("int")
    quintile_stats = running_counts.groupBy(
        *_METRIC_DAY_KEY, quintile.alias("fifth")
    ).agg(
        F.sum("coins").alias("coins"),
        F.sum("priced").alias("priced_coins"),
        F.coalesce(F.try_divide(F.sum("sum"), F.sum("priced")), F.lit(1.0)).alias(
            "growth"
        ),
    )
    cumulative_window = Window.partitionBy("metric", "fifth").orderBy("utc_day")
    return quintile_stats.withColumn(
        "wealth", F.product("growth").over(cumulative_window)
    )


@job
def metric_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the metrics predict returns by compounding daily quintile returns."""
    return backtest_quintiles(read_input(spark, data_dir, "market_history"))
