"""Expected trading volume as a function of market cap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.functions.numbers import positive_or_null, varies
from coinmill.operators.history import get_daily_closes
from coinmill.operators.joins import Lookup
from coinmill.registry import job
from coinmill.runtime import materialize
from coinmill.sources.inputs import read_input


def regress_volume_on_market_cap(history: DataFrame, min_coins: int = 10) -> DataFrame:
    """Regress log volume on log market cap per day; ``volume_ratio`` is actual / expected volume.

    Days with fewer than ``min_coins`` closes, or with no variance in market cap, are dropped.
    """
    closes = get_daily_closes(history, "market_cap", "total_volume").select(
        "utc_day",
        "gecko_id",
        F.log(positive_or_null("market_cap")).alias("log_cap"),
        F.log(positive_or_null("total_volume")).alias("log_volume"),
    )
    valid_closes = materialize(closes.dropna())
    daily_fits = valid_closes.groupBy("utc_day").agg(
        F.regr_slope("log_volume", "log_cap").alias("slope"),
        F.regr_intercept("log_volume", "log_cap").alias("intercept"),
        ((F.count("*") >= min_coins) & varies("log_cap")).alias("sound"),
    )
    coefficients = Lookup(daily_fits.filter("sound").drop("sound"), ["utc_day"])
    expected = F.col("intercept") + F.col("slope") * F.col("log_cap")
    return coefficients.join_to(valid_closes, spread_by=["gecko_id"]).withColumns(
        {
            "expected_log_volume": expected,
            "volume_ratio": F.exp(F.col("log_volume") - expected),
        }
    )


@job
def liquidity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each coin's daily trading volume with the volume expected for its market cap."""
    return regress_volume_on_market_cap(read_input(spark, data_dir, "market_history"))
