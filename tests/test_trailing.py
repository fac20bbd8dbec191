"""Trailing statistics must not depend on how quotes are partitioned. All test data is synthetic."""

import math
import random
from datetime import datetime, timedelta, timezone

import pytest

from coinmill.plans.prices.trailing import (
    PERIOD_DAYS,
    find_skewed_periods,
    compute_trailing_stats,
)
from coinmill.runtime import MIN_HOT_KEY_ROWS_SETTING
from coinmill.sql import load_sql
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    make_input_df,
    get_physical_plan,
    run_sql,
    settings,
    values,
    write_tables,
)

SKEW_SCENARIOS = {
    "no period is busy": {},
    "busy periods are broadcast": {MIN_HOT_KEY_ROWS_SETTING: "1000"},
    "nothing is broadcast": LARGE_DATA_SETTINGS | {MIN_HOT_KEY_ROWS_SETTING: "1000"},
    "most periods are busy": LARGE_DATA_SETTINGS,
}


def offset_from_period_start(period: int, **offset: float) -> datetime:
    """Return the timestamp at the given offset from the start of a period."""
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    return epoch + timedelta(days=period * PERIOD_DAYS) + timedelta(**offset)


def snapshots(keys: list[tuple[str | None, datetime | None]]) -> list[dict]:
    rng = random.Random(1)
    return [
        {
            "doc_id": doc_id,
            "gecko_id": coin,
            "last_updated": timestamp,
            "current_price": rng.uniform(1, 2),
            "high_24h": rng.choice([None, math.nan, 2.0]),
        }
        for doc_id, (coin, timestamp) in enumerate(keys)
    ]


def make_edge_case_history() -> list[dict]:
    """Build quotes around period boundaries, with bursts on either side, duplicates and invalid rows."""
    boundary_timestamps = [
        offset_from_period_start(period, hours=hours, microseconds=micros)
        for period in (-1, 0, 660)
        for hours in (-72, -48, -24, 0, 24, 48)
        for micros in (-1, 0, 1)
    ]
    bursts = [
        ("before", -100),
        ("just before", -1),
        ("after", 30),
        ("both", -100),
        ("both", 0),
    ]
    keys = [
        (coin, timestamp)
        for coin in [*dict(bursts), "a", "A", "", None]
        for timestamp in [*boundary_timestamps, None]
    ]
    keys += [
        (coin, offset_from_period_start(660, hours=hours, seconds=i))
        for coin, hours in bursts
        for i in range(300)
    ]
    # The later quote's only baseline is two days earlier, in the previous period.
    keys += [
        (coin, offset_from_period_start(660, days=days))
        for coin in ("gap", "wakes")
        for days in (-2, 0)
    ]
    keys += [
        ("wakes", offset_from_period_start(660, hours=50, seconds=i))
        for i in range(300)
    ]
    rows = snapshots(keys + keys[::7])
    for row, price in zip(reversed(rows), [None, 0.0, -1.0, math.nan, math.inf]):
        row["current_price"] = price
    return rows + rows[::5]


@pytest.mark.parametrize("dealing", SKEW_SCENARIOS)
def test_edge_cases_at_period_boundaries_match_sql(spark, tmp_path, dealing):
    rows = make_edge_case_history()
    expected = run_sql(
        write_tables(tmp_path, market_history=rows), load_sql("trailing_24h_figures")
    )
    with settings(spark, SKEW_SCENARIOS[dealing]):
        assert_same_rows(
            compute_trailing_stats(make_input_df(spark, "market_history", rows)),
            expected,
        )


@pytest.mark.parametrize(
    "keys", [[], [(None, offset_from_period_start(660)), ("a", None)]]
)
def test_history_without_valid_quotes_produces_no_stats(spark, keys):
    assert compute_trailing_stats(
        make_input_df(spark, "market_history", snapshots(keys))
    ).isEmpty()


def test_quotes_are_replicated_after_shuffle(spark):
    rows = snapshots(
        [
            (coin, offset_from_period_start(660, hours=hours))
            for coin in "ab"
            for hours in range(-60, 60)
        ]
    )
    stats_df = compute_trailing_stats(make_input_df(spark, "market_history", rows))
    assert len(stats_df.collect()) == len(rows)
    post_shuffle_plan, *pre_shuffle_plans = (
        get_physical_plan(stats_df)
        .partition("== Initial Plan ==")[0]
        .split("- Exchange ")
    )
    assert len(pre_shuffle_plans) == 1
    assert "explode([true,false])" in post_shuffle_plan
    assert post_shuffle_plan.count("Sort [") == 2


def test_burst_in_lookback_window_also_marks_next_period_as_skewed(spark):
    keys = [
        (coin, offset_from_period_start(660, hours=hours, seconds=i))
        for coin, hours, count in [
            ("early", -49, 11),
            ("late", -48, 11),
            ("small", -1, 10),
        ]
        for i in range(count)
    ]
    skewed_df = find_skewed_periods(
        make_input_df(spark, "market_history", snapshots(keys)), max_rows=10
    )
    assert values(skewed_df, "gecko_id", "period") == [
        ("early", 659),
        ("late", 659),
        ("late", 660),
    ]
