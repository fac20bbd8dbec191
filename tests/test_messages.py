"""Tests for parsing messages into rows. All messages, including malformed ones, are synthetic."""

import math

from coinmill.operators.messages import build_table_rows
from coinmill.schemas import MARKET_FIELDS, METRICS
from tests.support import at, make_input_df, message, to_records, settings, values


def loaded(spark, payloads: list, topic: str = "markets"):
    log_df = make_input_df(
        spark,
        "message_log",
        [message(i, value, topic) for i, value in enumerate(payloads)],
    )
    return build_table_rows(log_df, topic, keep=["msg_offset"])


def test_circulating_movement_is_percentage_of_supply_traded(spark):
    cases = [
        ((1000, 2, 4000), 12.5),
        ((1000, 0, 4000), None),
        ((1000, None, 4000), None),
        ((1000, 2, 0), None),
        ((1000, 2, None), None),
        ((None, 2, 4000), None),
        ((0, 2, 4000), 0.0),
        ((1000, -2, 4000), -12.5),
        ((1000, 0.5, 1000), 200.0),
        # Volume and supply are narrowed to 32-bit floats before the division.
        ((16_777_217, 1, 16_777_216), 100.0),
        ((1000, 2, 1e-50), None),
        ((1e39, 2, 4000), math.inf),
    ]
    columns = ("total_volume", "current_price", "circulating_supply")
    df = loaded(spark, [dict(zip(columns, inputs)) for inputs, _ in cases])
    assert values(df, "circulating_movement") == [expected for _, expected in cases]


def test_day_differences_use_utc_dates_in_any_session_time_zone(spark):
    cases = [
        ("2024-01-01T00:00:00.000Z", "2021-11-10T14:24:11.849Z", 782),
        ("2024-01-02T00:00:01Z", "2024-01-01T23:59:59Z", 1),
        ("2024-01-01T23:59:59Z", "2024-01-01T00:00:00Z", 0),
        ("2024-01-02T12:00:00Z", "2024-01-01T23:30:00-02:00", 0),
        ("2024-01-01T00:00:00Z", "2024-01-03T00:00:00Z", -2),
        ("2024-03-01T00:00:00", "2024-02-28", 2),
        ("1970-01-01T00:00:00Z", "1969-12-31T23:59:59.5Z", 1),
        ("2024-01-01T00:00:00Z", "2021-02-30T00:00:00Z", None),
        ("2024-01-01T00:00:00Z", None, None),
    ]
    payloads = [
        {"last_updated": end, "ath_date": start, "atl_date": start}
        for end, start, _ in cases
    ]
    for time_zone in ("UTC", "Pacific/Kiritimati", "America/New_York"):
        with settings(spark, {"spark.sql.session.timeZone": time_zone}):
            actual = values(loaded(spark, payloads), "days_from_ath", "days_from_atl")
        assert actual == [(days, days) for *_, days in cases]


def test_parses_only_iso_8601_timestamps(spark):
    cases = {
        "2024-01-02": at(days=1),
        "2024-01-02T03:04": at(days=1, hours=3, minutes=4),
        "2024-01-01T05:30:00.000001+0530": at(microseconds=1),
        "20240301": at(days=60),
        "20240301T120000Z": at(days=60, hours=12),
        "2024-03-01T12Z": at(days=60, hours=12),
        "2024-03-01T12:00:00,5Z": at(days=60, hours=12, seconds=0.5),
        "20240301T1230-01": at(days=60, hours=13.5),
        **dict.fromkeys(["2024-0301", "20240230", "1709251200", "2024-03-01T"]),
        **dict.fromkeys(
            ["", "2024", "12:30:00", "today", "2024-01-02T25:00:00Z", "2024-1-2"]
        ),
    }
    df = loaded(spark, [{"last_updated": text} for text in cases])
    assert values(df, "last_updated") == list(cases.values())


def test_type_mismatch_nulls_only_the_affected_field(spark):
    invalid_ranks = ["7", 7.0, 3 * 10**9, True, [7], {"name": "inner"}]
    payloads = [
        {"gecko_id": "a", "market_cap_rank": rank, "name": "A"}
        for rank in [7, *invalid_ranks]
    ]
    actual = values(loaded(spark, payloads), "gecko_id", "market_cap_rank", "name")
    assert actual == [("a", 7, "A")] + [("a", None, "A")] * len(invalid_ranks)


def test_malformed_message_produces_all_null_row(spark):
    malformed = [
        None,
        b"",
        b'{"gecko_id": "a", "na',
        b'[{"gecko_id": "a"}]',
        b'{"gecko_id": "\xff"}',
    ]
    null_row = dict.fromkeys([*MARKET_FIELDS, *METRICS])
    assert to_records(loaded(spark, malformed).drop("msg_offset")) == [null_row] * len(
        malformed
    )


def test_platform_maps_pass_through_unchanged(spark):
    valid_platforms = [{}, None, {"": ""}, {"main": None}, {"main": " 0xAB "}]
    payloads = [
        {"platforms": platforms, "name": 12}
        for platforms in [*valid_platforms, [], "main", 1]
    ]
    actual = values(loaded(spark, payloads, "lists"), "platforms", "name")
    assert actual == [
        (platforms, "12") for platforms in [*valid_platforms, None, None, None]
    ]
