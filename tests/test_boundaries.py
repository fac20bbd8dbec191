"""Test each job's boundary conditions against hand-computed results. All rows are synthetic."""

import math

import pytest

from coinmill.operators.responses import HEALTHY_PING, PING_KEY
from coinmill.registry import all_jobs
from tests.support import at, make_response, values, write_tables

SOURCE_URL = "https://coins.example/"


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: all_jobs()[job](
        spark, write_tables(tmp_path, **tables)
    )


def stored(rows: list[dict]) -> list[dict]:
    defaults = {
        "gecko_id": "a",
        "last_updated": at(),
        "loaded_at": at(),
        "current_price": 1.0,
    }
    return [defaults | row | {"doc_id": doc_id} for doc_id, row in enumerate(rows)]


def runs(count: int) -> list[dict]:
    return [
        {"run_id": n, "base_url": SOURCE_URL, "started_at": at(days=n)}
        for n in range(count)
    ]


def test_trailing_windows_include_24h_and_48h_boundaries(run):
    timestamps = [at(), at(hours=24), at(hours=72), at(hours=120, microseconds=1)]
    rows = [
        {"last_updated": ts, "current_price": 2.0**n} for n, ts in enumerate(timestamps)
    ]
    result_df = run("trailing_24h_figures", market_history=stored(rows))
    assert values(
        result_df, "quotes_24h", "seen_low", "base_price", "seen_change_percentage"
    ) == [
        (1, 1, None, None),
        (2, 1, 1, 100),
        (1, 4, 2, 100),
        (1, 8, None, None),
    ]


def test_index_weights_are_equal_for_20_coins_and_capped_for_21(run):
    daily_caps = [[1000.0] + [1.0] * 19, [1000.0] * 19 + [3.0, 1.0]]
    rows = [
        {"gecko_id": f"{n:02}", "last_updated": at(days=day), "market_cap": cap}
        for day, caps in enumerate(daily_caps)
        for n, cap in enumerate(caps)
    ]
    weights = values(run("capped_index_weights", market_history=stored(rows)), "weight")
    assert weights == pytest.approx([0.05] * 39 + [0.0375, 0.0125])


def test_drawdown_breaks_peak_and_trough_ties_by_earliest_day(run):
    prices = [4.0, 4.0, 1.0, 3.0, 1.0, 4.0, 5.0]
    rows = [
        {"last_updated": at(days=n), "current_price": price}
        for n, price in enumerate(prices)
    ]
    result_df = run(
        "max_drawdown", market_history=stored([*rows, {"gecko_id": "flat"}])
    )
    (drawdown, *days), flat_row = values(
        result_df, "max_drawdown", "peak_day", "trough_day", "recovery_day"
    )
    assert (drawdown, [day.day for day in days]) == (0.75, [1, 3, 6])
    assert flat_row == (0, None, None, None)


def test_zero_nan_and_spaces_are_not_empty(run):
    older = {"symbol": "old", "name": "Old", "market_cap": 5.0, "ath": 5.0, "atl": 5.0}
    newer = {"symbol": "", "name": " ", "market_cap": 0.0, "ath": math.nan}
    undated = {"last_updated": None, "atl": 9.0, "max_supply": 9.0}
    result_df = run("first_non_empty", market_history=stored([older, newer, undated]))
    [(ath, *other_values)] = values(
        result_df, "ath", "symbol", "name", "market_cap", "atl", "max_supply"
    )
    assert math.isnan(ath)
    assert other_values == ["old", " ", 0, 5, 9]


def test_versioning_distinguishes_null_from_empty_map_and_ignores_key_order(run):
    platform_maps = [None, {}, {"a": "1", "b": None}, {"b": None, "a": "1"}, None]
    rows = [
        {"loaded_at": at(days=n), "platforms": platforms}
        for n, platforms in enumerate(platform_maps)
    ]
    assert values(
        run("catalog_versions", catalog_history=stored(rows)), "loads", "valid_to"
    ) == [
        (1, at(days=1)),
        (1, at(days=2)),
        (2, at(days=4)),
        (1, None),
    ]


def test_catalog_diff_skips_runs_without_valid_catalog(run):
    first_catalog = [{"id": "a", "platforms": None}, {"id": "b"}]
    third_catalog = [
        {"id": "a", "platforms": {}},
        {"id": "b", "name": None},
        {"id": "b", "name": "Again"},
    ]
    bodies = enumerate([first_catalog, "<html>", third_catalog, []])
    responses = [
        make_response(n, "coins/list", body, run_id=n, crawler="lists")
        for n, body in bodies
    ]
    result_df = run("catalog_run_diff", crawl_runs=runs(4), api_responses=responses)
    assert values(
        result_df, "run_id", "gecko_id", "previous_run_id", "change_kind"
    ) == [
        (2, "a", 0, "changed"),
        (3, "a", 2, "delisted"),
        (3, "b", 2, "delisted"),
    ]


def test_coin_is_fresh_for_exactly_72_hours(run):
    now = at(hours=72)
    before_cutoff = at(microseconds=-1)
    rows = [
        {"gecko_id": "a"},
        {"gecko_id": "b", "loaded_at": now, "last_updated": before_cutoff},
        {"gecko_id": "c", "loaded_at": now, "last_updated": None},
        {"gecko_id": "d", "loaded_at": before_cutoff, "last_updated": now},
    ]
    actual = values(run("stale_coins", market_history=stored(rows)), "freshness")
    assert actual == ["fresh", "frozen", "frozen", "dropped"]


def test_health_check_requires_exact_ping_message(run):
    healthy_body = {PING_KEY: HEALTHY_PING}
    responses = [
        make_response(0, "coins/list", "", status=503),
        make_response(1, "ping", healthy_body, status=503),
        make_response(2, "ping", healthy_body | {"more": 1}),
        make_response(3, "ping", healthy_body),
        make_response(4, "ping", {PING_KEY: f"{HEALTHY_PING} "}, run_id=2),
        make_response(5, "coins/list", [], run_id=2),
    ]
    result_df = run("response_gate", crawl_runs=runs(3), api_responses=responses)
    assert values(result_df, "pings", "admitted_at", "admitted_responses") == [
        (0, None, 0),
        (3, at(seconds=2), 1),
        (1, None, 0),
    ]


def test_last_attempt_determines_request_outcome(run):
    attempts = [
        (0, 200, "[]"),
        (0, None, ""),
        (1, 429, ""),
        (1, 200, '["é"]'),
        (2, 200, "{}"),
    ]
    responses = [make_response(9, "coins/list", [{"id": "a"}] * 151)] + [
        make_response(n, "coins/markets", body, request_no=request_no, status=status)
        for n, (request_no, status, body) in enumerate(attempts)
    ]
    result_df = run("fetch_responses", crawl_runs=runs(2), api_responses=responses)
    assert values(result_df, "attempts", "body_bytes", "outcome") == [
        (2, 0, "timeout"),
        (2, 6, "ok"),
        (1, 2, "bad_body"),
        (0, None, "no_answer"),
    ]


def test_pending_files_have_safe_paths_and_are_missing_or_marked_for_overwrite(run):
    destinations = [
        ("a", None),
        ("a", True),
        ("A", None),
        ("..", True),
        ("a..b", False),
        ("/a", True),
    ]
    manifest = [
        {"entry_id": n, "file_id": "f", "dest_path": path, "do_overwrite": overwrite}
        for n, (path, overwrite) in enumerate(destinations)
    ]
    result_df = run(
        "pending_files", file_manifest=manifest, landed_files=[{"file_path": "a"}]
    )
    assert values(result_df, "entry_id") == [1, 2, 4]
