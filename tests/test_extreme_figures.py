"""Numerical stability tests using synthetic feed errors near the limits of the double range."""

import pytest

from coinmill.models.segments import build_coin_profiles, fit_segments
from coinmill.plans.market.summaries import daily_overview
from coinmill.plans.prices.smoothing import compute_ewma
from tests.support import at, make_input_df, values


def history(spark, rows: list[tuple[str, int, dict]]):
    records = [
        {
            "doc_id": i,
            "gecko_id": coin,
            "last_updated": at(days=day),
            "current_price": 1.0,
        }
        | overrides
        for i, (coin, day, overrides) in enumerate(rows)
    ]
    return make_input_df(spark, "market_history", records)


def test_market_concentration_is_scale_invariant(spark):
    rows = [
        (coin, day, {"market_cap": share * scale})
        for day, scale in enumerate([1e-300, 1e9, 1e300])
        for coin, share in [("a", 0.75), ("b", 0.25)]
    ]
    overview_df = daily_overview(history(spark, rows))
    assert values(overview_df, "concentration") == pytest.approx([0.625] * 3)


def test_ewma_decays_extreme_price_without_overflow(spark):
    rows = [
        ("a", 0, {}),
        ("a", 1, {"current_price": 1e308}),
        ("a", 2, {}),
        ("a", 2000, {}),
    ]
    smoothed = values(compute_ewma(history(spark, rows)), "smoothed_price")
    assert smoothed == pytest.approx([1, 5e307, 2.5e307, 1])


def test_price_change_outlier_is_assigned_to_separate_segment(spark):
    base_fields = {"market_cap": 100.0, "total_volume": 1.0}
    rows = [
        (coin, day, base_fields | {"price_change_percentage_24h": pct_change})
        for day in range(5)
        for coin, pct_change in [("a", 1.0), ("b", 2.0), ("wild", 1e308)]
    ]
    profiles_df = build_coin_profiles(history(spark, rows))
    segment_col = fit_segments(profiles_df, count=2).segment()
    a, b, outlier = values(profiles_df.withColumn("segment", segment_col), "segment")
    assert a == b != outlier
