"""Next-day forecasts. Features use only earlier days' data, to avoid look-ahead bias."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.functions.numbers import (
    finite_or_null,
    positive_or_null,
    is_positive,
    relative_change,
)
from coinmill.models.linear import (
    FIRST_TEST_DAY,
    evaluate_classifier,
    fit_least_squares,
    fit_logistic,
)
from coinmill.operators.history import (
    COIN_DAY_KEY,
    coin_day_window,
    get_daily_closes,
    previous_day_value,
)
from coinmill.registry import job
from coinmill.runtime import materialize
from coinmill.sources.inputs import read_input
from coinmill.sources.tables import Table

LARGE_MOVE_THRESHOLD = 0.05
# Larger moves are mostly bad ticks, so they are clipped to this value when estimating volatility.
MOVE_CAP = 0.25
# Prior for the daily move, and therefore the estimate for a coin with no history.
TYPICAL_MOVE = 0.03

VOLUME_FEATURES = ("above_3d", "above_7d", "above_28d", "weekend_step")
MOVE_FEATURES = ("moves_7d", "moves_60d", "reported_moves", "reported_ranges")


def _trailing_aggregate(aggregate: Column, days: int) -> Column:
    return aggregate.over(coin_day_window().rangeBetween(-days, -1))


def build_volume_examples(history: DataFrame) -> DataFrame:
    """Build log volumes and `VOLUME_FEATURES` for each close that has a previous-day close.

    The ``above_*`` features are trailing averages of log volume minus the previous day's value.
    """
    closes = get_daily_closes(history, "total_volume").filter(
        is_positive("total_volume")
    )
    previous = previous_day_value("log_volume")

    def is_weekend(day: Column) -> Column:
        return (F.weekday(day) >= 5).cast("double")

    day = F.col("utc_day")
    return (
        closes.select(
            *COIN_DAY_KEY,
            F.log(F.col("total_volume").cast("double")).alias("log_volume"),
        )
        .withColumns(
            {
                "previous_log_volume": previous,
                **{
                    f"above_{n}d": _trailing_aggregate(F.avg("log_volume"), n)
                    - previous
                    for n in (3, 7, 28)
                },
                "weekend_step": is_weekend(day) - is_weekend(F.date_sub(day, 1)),
            }
        )
        .filter(F.col("previous_log_volume").isNotNull())
    )


def forecast_volumes(
    history: DataFrame, model_table: Table, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Train on daily log volume changes before ``first_test_day`` and forecast the remaining days.

    The model is saved with its test RMSE and that of a naive previous-day baseline.
    """
    examples = materialize(build_volume_examples(history))
    is_test = F.col("utc_day") >= first_test_day
    actual = F.col("log_volume")
    previous = F.col("previous_log_volume")
    model = fit_least_squares(
        examples.filter(~is_test), VOLUME_FEATURES, actual - previous
    )
    forecasts = examples.filter(is_test).select(
        *COIN_DAY_KEY, previous, actual, (previous + model.score()).alias("forecast")
    )
    metrics = forecasts.agg(
        F.count("*").alias("rows"),
        F.sqrt(F.avg(F.pow(F.col("forecast") - actual, 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(previous - actual, 2))).alias("baseline_rmse"),
    )
    model.save(model_table, metrics.first().asDict())
    return forecasts


def build_move_examples(history: DataFrame) -> DataFrame:
    """Build ``large_move`` and `MOVE_FEATURES` for each close that has a previous-day close.

    Each feature is the log of a smoothed trailing mean of absolute moves, computed either from the
    closes or from the source's 24h statistics.
    """

    def log_mean_abs_move(move: Column, days: int) -> Column:
        clipped = F.when(move.isNotNull(), F.least(F.abs(move), F.lit(MOVE_CAP)))
        total = F.zeroifnull(_trailing_aggregate(F.sum(clipped), days)) + TYPICAL_MOVE
        return F.log(total / (_trailing_aggregate(F.count(clipped), days) + 1))

    closes = get_daily_closes(
        history, "price_change_percentage_24h", "high_24h", "low_24h"
    )
    change = F.col("change")
    reported_range = relative_change(
        positive_or_null("high_24h"), positive_or_null("low_24h")
    )
    return (
        closes.withColumn(
            "change", relative_change("close_price", previous_day_value("close_price"))
        )
        .select(
            *COIN_DAY_KEY,
            (F.abs(change) > LARGE_MOVE_THRESHOLD).alias("large_move"),
            log_mean_abs_move(change, 7).alias("moves_7d"),
            log_mean_abs_move(change, 60).alias("moves_60d"),
            log_mean_abs_move(
                finite_or_null("price_change_percentage_24h") / 100, 60
            ).alias("reported_moves"),
            log_mean_abs_move(reported_range, 60).alias("reported_ranges"),
        )
        .filter(F.col("large_move").isNotNull())
    )


def predict_large_moves(
    history: DataFrame, model_table: Table, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Train a large-move classifier on the days before ``first_test_day`` and score the rest."""
    examples = materialize(build_move_examples(history))
    is_test = F.col("utc_day") >= first_test_day
    model = fit_logistic(examples.filter(~is_test), MOVE_FEATURES, "large_move")
    predictions = examples.filter(is_test).select(
        *COIN_DAY_KEY, "large_move", model.probability().alias("probability")
    )
    model.save(
        model_table, evaluate_classifier(predictions, "probability", "large_move")
    )
    return predictions


@job
def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each coin's trading volume one day ahead over the held-out test period."""
    history = read_input(spark, data_dir, "market_history")
    return forecast_volumes(history, Table.scratch(spark, "volume-model"))


@job
def large_move_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a coin's price moves by more than 5 percent the next day."""
    history = read_input(spark, data_dir, "market_history")
    return predict_large_moves(history, Table.scratch(spark, "large-move-model"))
