"""Test the blocklist temporal join against a per-capture reference. All URLs are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from coinmill.llm.url_filters import (
    ACTIONS,
    drop_blocked,
    flag_blocked_captures,
    build_validity_intervals,
)
from coinmill.operators.python_rows import create_small_df
from tests.support import assert_same_rows, at, get_physical_plan, values


def day(offset: float | None):
    return None if offset is None else at(days=offset)


def make_entries_df(spark, *entries: tuple):
    rows = [
        {
            "pattern": pattern,
            "action": action,
            "effective_at": day(start),
            "expires_at": day(end),
        }
        for pattern, action, start, end in entries
    ]
    time_fields = "effective_at timestamp, expires_at timestamp"
    return create_small_df(
        spark, rows, f"pattern string, action string, category string, {time_fields}"
    )


def make_captures_df(spark, *captures: tuple):
    rows = [
        {"no": i, "url": url, "fetched_at": day(n)}
        for i, (url, n) in enumerate(captures)
    ]
    df = create_small_df(spark, rows, "no int, url string, fetched_at timestamp")
    return df.withColumns(
        dict.fromkeys(["row", "pattern", "host", "decision"], F.lit("theirs"))
    )


def reference_decision(entries: list[tuple], url: str, fetch_day: int) -> str | None:
    host, *path = url.split("/")
    labels = host.split(".")
    for suffix_start in range(len(labels)):
        for depth in range(len(path), -1, -1):
            pattern = "/".join([".".join(labels[suffix_start:]), *path[:depth]])
            history = [
                (start, ACTIONS.index(action), 99 if end is None else end)
                for entry_pattern, action, start, end in entries
                if entry_pattern == pattern and start <= fetch_day
            ]
            _, strictness, end = max(history, default=(0, 0, 0))
            if strictness and fetch_day < end:
                return ACTIONS[strictness]
    return None


@pytest.mark.usefixtures("as_if_large")
def test_frequently_updated_blocklist_matches_reference(spark):
    rng = random.Random(0)

    def random_url() -> str:
        labels = rng.choices("ab", k=rng.randrange(3))
        path = rng.choices("xy", k=rng.randrange(3))
        return "/".join([".".join([*labels, "example"]), *path])

    def random_day() -> int:
        return rng.randrange(40)

    entries = [
        (
            random_url(),
            rng.choice(ACTIONS),
            random_day(),
            rng.choice([None, random_day()]),
        )
        for _ in range(400)
    ]
    captures = [(random_url(), random_day()) for _ in range(1500)]
    captures_df = make_captures_df(
        spark, *[(f"https://{url}", n) for url, n in captures]
    )
    actual = values(
        flag_blocked_captures(captures_df, make_entries_df(spark, *entries)), "action"
    )
    assert actual == [reference_decision(entries, *capture) for capture in captures]


def test_builds_validity_intervals_from_entries(spark):
    entries_df = make_entries_df(
        spark,
        *[("A.example.", "block", 1, None)] * 2,
        ("a.example", "allow", 1, None),
        ("https://a.example/", "remove", 3, None),
        ("a.example", "allow", 5, 6),
        ("a.example", "block", 8, None),
        ("a.example", "unheard of", 9, None),
        ("a.example", None, 9, None),
        ("b.example", "block", 4, 4),
        ("b.example", "block", None, None),
        (None, "block", 1, None),
        ("", "block", 1, None),
    )
    assert values(
        build_validity_intervals(entries_df),
        "pattern",
        "action",
        "valid_from",
        "valid_to",
    ) == [
        ("a.example", "allow", day(5), day(6)),
        ("a.example", "block", day(1), day(3)),
        ("a.example", "block", day(8), None),
    ]


def test_matches_host_path_and_time_boundaries_exactly(spark):
    entries_df = make_entries_df(
        spark, ("bad.example", "block", 1, 3), ("bad.example/ok", "allow", 0, 9)
    )
    cases = [
        (("http://bad.example", 0.999), False),
        *[(("http://bad.example", 1), True)] * 2,
        (("http://bad.example", 3), False),
        ((" HTTPS://user:word@WWW.Bad.Example.:8080/a?b#c", 2), True),
        (("http://" + "a." * 20_000 + "bad.example" + "/b" * 20_000, 2), True),
        (("http://notbad.example", 2), False),
        (("http://bad.example@good.example/bad.example?bad.example", 2), False),
        (("http://bad.example//%6Fk/page", 2), False),
        (("http://bad.example/okay%", 2), True),
        (("http://bad.example", None), False),
        (("", 2), False),
        ((None, 2), False),
    ]
    captures_df = make_captures_df(spark, *[capture for capture, _ in cases])
    flagged_df = flag_blocked_captures(captures_df, entries_df)
    assert values(flagged_df, "blocked") == [blocked for _, blocked in cases]
    allowed_ids = [i for i, (_, blocked) in enumerate(cases) if not blocked]
    assert_same_rows(
        drop_blocked(captures_df, entries_df),
        captures_df.filter(F.col("no").isin(allowed_ids)),
    )
    assert "Python" not in get_physical_plan(flagged_df)


def test_handles_empty_captures_or_blocklist(spark):
    assert flag_blocked_captures(
        make_captures_df(spark), make_entries_df(spark, ("a", "block", 1, 2))
    ).isEmpty()
    flagged_df = flag_blocked_captures(
        make_captures_df(spark, ("http://a", 1)), make_entries_df(spark)
    )
    assert values(flagged_df, "blocked", "pattern") == [(False, None)]
