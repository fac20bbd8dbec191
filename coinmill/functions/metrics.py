"""Derived metrics for market snapshots."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coinmill.functions.numbers import is_non_negative, is_positive
from coinmill.functions.times import days_between


def days_since_high() -> Column:
    """Return UTC calendar days from the all-time high to the quote; negative if the high is later."""
    return days_between("ath_date", "last_updated")


def days_since_low() -> Column:
    """Return UTC calendar days from the all-time low to the quote; negative if the low is later."""
    return days_between("atl_date", "last_updated")


def coins_traded() -> Column:
    """Return the 24-hour volume in coins; null if the price is null or 0."""
    return F.try_divide(F.col("total_volume").cast("double"), "current_price")


def turnover_pct() -> Column:
    """Return 24-hour coin volume as a percentage of circulating supply; null for null or 0 supply."""
    return (
        F.try_divide(coins_traded(), F.col("circulating_supply").cast("double")) * 100
    )


def has_valid_turnover() -> Column:
    """Check whether volume, price and supply are valid inputs for `turnover_pct`."""
    has_valid_divisors = is_positive("current_price") & is_positive(
        "circulating_supply"
    )
    return is_non_negative("total_volume") & has_valid_divisors


def snapshot_metrics() -> dict[str, Column]:
    """Return the snapshot metrics keyed by column name, for ``DataFrame.withColumns``."""
    return {
        "days_from_ath": days_since_high(),
        "days_from_atl": days_since_low(),
        "circulating_movement": turnover_pct(),
    }
