"""Predict which coins are about to stop receiving quotes.

Relative to a cutoff date, a coin is active if it was quoted in the preceding 14 days, and is labelled
dormant if it has no quote from day 7 up to, but excluding, day 15. The model is trained on a cutoff
15 days earlier, so all training labels are known by the scoring cutoff.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.functions.numbers import positive_or_null
from coinmill.functions.times import utc_day
from coinmill.models.linear import FIRST_TEST_DAY, evaluate_classifier, fit_logistic
from coinmill.operators.history import QUOTE_KEY, has_quote_key
from coinmill.operators.latest import last_per_key
from coinmill.registry import job
from coinmill.runtime import materialize, run_concurrently
from coinmill.sources.inputs import read_input
from coinmill.sources.tables import Table

ACTIVE_DAYS = 14
SILENT_FROM_DAY = 7
SILENT_UNTIL_DAY = 15
# Imputed log(volume / market cap) for coins missing either value.
DEFAULT_LOG_TURNOVER = -3.5

FEATURES = (
    "quiet_for",
    "active_days",
    "earlier_days",
    "fading",
    "log_turnover",
    "volume_trend",
)


def compute_daily_activity(history: DataFrame) -> DataFrame:
    """Compute the distinct quote count, mean log volume and mean log turnover per coin and day."""
    deduplicated = last_per_key(
        history.filter(has_quote_key()),
        QUOTE_KEY,
        ["doc_id"],
        ["total_volume", "market_cap"],
    )
    log_volume = F.log(positive_or_null("total_volume"))
    return deduplicated.groupBy(
        "gecko_id", utc_day("last_updated").alias("utc_day")
    ).agg(
        F.count("*").alias("quotes"),
        F.avg(log_volume).alias("log_volume"),
        F.avg(log_volume - F.log(positive_or_null("market_cap"))).alias("log_turnover"),
    )


def get_active_coins(activity: DataFrame, cutoff: date) -> DataFrame:
    """Return the coins active at ``cutoff``, with pre-cutoff `FEATURES` and the ``went_silent`` label."""
    day_offset = F.datediff("utc_day", F.lit(cutoff))

    def in_range(start_day: int, end_day: int) -> Column:
        return (day_offset >= start_day) & (day_offset < end_day)

    def mean_in_range(column: str, start_day: int, end_day: int) -> Column:
        return F.avg(F.when(in_range(start_day, end_day), F.col(column)))

    def log_day_count(start_day: int, end_day: int) -> Column:
        return F.log1p(F.count_if(in_range(start_day, end_day)))

    start, midpoint = -ACTIVE_DAYS, -ACTIVE_DAYS // 2
    log_turnover = F.coalesce(
        mean_in_range("log_turnover", midpoint, 0),
        mean_in_range("log_turnover", start, 0),
    )
    volume_trend = mean_in_range("log_volume", midpoint, 0) - mean_in_range(
        "log_volume", 2 * start, midpoint
    )
    by_coin = activity.filter(in_range(2 * start, SILENT_UNTIL_DAY)).groupBy("gecko_id")
    return by_coin.agg(
        F.sum(F.when(in_range(start, 0), F.col("quotes"))).alias("recent_quotes"),
        (~F.bool_or(day_offset >= SILENT_FROM_DAY)).alias("went_silent"),
        F.log(-F.max(F.when(day_offset < 0, day_offset))).alias("quiet_for"),
        log_day_count(start, 0).alias("active_days"),
        log_day_count(2 * start, start).alias("earlier_days"),
        (log_day_count(start, midpoint) - log_day_count(midpoint, 0)).alias("fading"),
        F.zeroifnull(log_turnover - DEFAULT_LOG_TURNOVER).alias("log_turnover"),
        F.zeroifnull(volume_trend).alias("volume_trend"),
    ).filter(F.col("recent_quotes").isNotNull())


def score_dormancy(
    history: DataFrame, model_table: Table, cutoff: date = FIRST_TEST_DAY
) -> DataFrame:
    """Train and save the model; return the dormancy ``risk`` and label of each coin active at ``cutoff``."""
    activity = materialize(compute_daily_activity(history))
    train_df, test_df = run_concurrently(
        history.sparkSession,
        lambda: materialize(
            get_active_coins(activity, cutoff - timedelta(days=SILENT_UNTIL_DAY))
        ),
        lambda: materialize(get_active_coins(activity, cutoff)),
    )
    model = fit_logistic(train_df, FEATURES, "went_silent")
    # Round for reproducibility: floating-point sums depend on partitioning, which later rows can change.
    risk = F.round(model.probability(), 9)
    scored = test_df.select(
        "gecko_id", "recent_quotes", "went_silent", risk.alias("risk")
    )
    model.save(model_table, evaluate_classifier(scored, "risk", "went_silent"))
    return scored


@job
def dormancy_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score active coins for dormancy risk, so crawls can drop those about to stop receiving quotes."""
    history = read_input(spark, data_dir, "market_history")
    return score_dormancy(history, Table.scratch(spark, "dormancy-model"))
