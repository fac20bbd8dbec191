"""Generate a small dataset of edge cases. All data, including the corrupted text, is synthetic.

Timestamps and numeric values are drawn from short lists so that ties and exact boundary values are
common. One hot coin accounts for a third of the rows, most of them within a few hours.
"""

import itertools
import json
import math
import random
import zipfile
from datetime import datetime, timedelta

from coinmill.operators.responses import HEALTHY_PING
from coinmill.schemas import MARKET_FIELDS, NUMBER_FIELDS, TIME_FIELDS
from tests.support import at, message, make_zip

HOT_COIN = "hot"
# The last two IDs sort differently by code point than by UTF-16 code unit.
COINS = [f"coin-{n}" for n in range(30)] + [
    "",
    " coin-1",
    "COIN-1",
    "a,b",
    "～",
    "\U0001f680",
]
EDGE_CASE_NUMBERS = [None, 0.0, -0.0, -3.0, math.nan, math.inf, -math.inf]
NAMES = [
    *[
        "Alpha Coin",
        " alpha coin ",
        "Alpha Coins",
        "Alpha Cion",
        "Alpha Coil",
        "lpha Coin",
        "Abcd",
    ],
    *[
        "Abcde",
        "aaaaaa",
        "aaaaa",
        "Rocket \U0001f680",
        "Rocket x",
        "ÉTOILE",
        "etoile",
        "",
        None,
    ],
    *['Say "hi"\n\\', "long" * 600, "long" * 600 + "!"],
]
PLATFORMS = [
    *[
        None,
        {},
        {"": ""},
        {"main": None},
        {"main": "0x0"},
        {"main": " 0X0 ", " main": "0x0"},
    ],
    *[{"main": "0xa", "side": "0xa"}, {"side": "0xa", "main": "0xa"}, {"Main": "0xa"}],
]
MISTYPED_VALUES = [
    "2.5",
    "NaN",
    "",
    True,
    {"usd": 1, "name": "inner"},
    [1],
    7.0,
    3 * 10**9,
    1e39,
    None,
]
EDGE_CASE_TIMESTAMPS = [
    *[
        "2024-01-02",
        "2024-01-02T03:04",
        "2024-01-02T03:04Z",
        "2024-01-02 03:04:05",
        "",
        "unknown",
    ],
    *[
        "2024-01-01T23:30:00-02:00",
        "2024-01-02T03:04:05.123456+0530",
        "2021-02-30T00:00:00Z",
    ],
    *[
        "2024",
        "12:30:00",
        "2024-01-02T25:00:00Z",
        "2024-03-10T02:30:00",
        20240102,
        None,
    ],
]
MALFORMED_MESSAGE_VALUES = [
    *[
        None,
        b"",
        b" ",
        b"null",
        b"7",
        b'"text"',
        b"{}",
        b"[]",
        b'[{"gecko_id": "x"}]',
        b"test",
    ],
    *[
        b'{"gecko_id": "x"',
        b'{"gecko_id": "x"} tail',
        b'{"gecko_id": "x"}{"gecko_id": "y"}',
    ],
    *[
        b'{"gecko_id": "x"},{"gecko_id": "y"}',
        b'{"gecko_id": "x"}]',
        b"{'gecko_id': 'x'}",
    ],
    *[b'{"gecko_id": "x", "ath": NaN}', b'{"gecko_id": "x",}', b'{"gecko_id": "\xff"}'],
    *[
        b"\x9c\xfe",
        b'{"gecko_id": "1inch"}',
        b'{"gecko_id": "true"}',
        b'{"gecko_id": -1.5}',
    ],
    *[
        b'{"gecko_id": 7, "name": true}',
        b'{"Gecko_Id": "x"}',
        b'\n {"gecko_id": "padded"} \r\n',
    ],
]
BAD_RESPONSES = [
    *[(None, None), (None, "[]"), (429, "[]"), (503, "<html>"), (200, None), (200, "")],
    *[(200, "{}"), (200, "null"), (200, '[{"id": "cut'), (200, '[{"id": "x"}] tail')],
    *[(200, "['x']"), (200, "[]")],
]
MALFORMED_ELEMENTS = [
    None,
    7,
    "withheld",
    '{"id": "in a string"}',
    [{"id": "x"}],
    {},
    {"ID": "x"},
    True,
]


def generate_dirty_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    runs, responses = _generate_crawls(rng)
    return {
        "market_history": _generate_market_history(rng),
        "catalog_history": _generate_catalog_history(rng),
        "message_log": _generate_message_log(rng),
        "crawl_runs": runs,
        "api_responses": responses,
        **_files(rng),
        "source_quotes": _generate_source_quotes(rng),
    }


def _assign_doc_ids(rng: random.Random, rows: list[dict]) -> list[dict]:
    rng.shuffle(rows)
    ids = rng.sample(range(-10, 10 * len(rows)), len(rows))
    return [row | {"doc_id": doc_id} for doc_id, row in zip(ids, rows)]


def _random_timestamp(rng: random.Random, coin: str, days: int) -> datetime:
    if coin == HOT_COIN and rng.random() < 0.8:
        return at(days=rng.choice([3, 4, 5]), minutes=rng.randrange(0, 150, 2))
    jitter = rng.choice([0, 0, 0, 1, -1])
    return at(
        days=rng.randrange(days),
        hours=rng.choice([0, 6, 12, 23.5]),
        microseconds=jitter,
    )


def _random_coin_id(rng: random.Random) -> str:
    return HOT_COIN if rng.random() < 1 / 3 else rng.choice(COINS)


def _random_snapshot(rng: random.Random, days: int) -> dict:
    coin = _random_coin_id(rng)
    prices = [
        1.0,
        1.0,
        1.04,
        1.1,
        1.25,
        rng.uniform(1, 1.3),
        rng.choice([0.01, 4, 100]),
    ]
    extreme_cap = 1e25 if coin == "a,b" else 0.0
    return dict.fromkeys(NUMBER_FIELDS, 2.0) | {
        "gecko_id": coin,
        "symbol": rng.choice(["sym", "", " ", "0", None]),
        "name": rng.choice(NAMES[:-2]),
        "current_price": rng.choice(prices),
        "market_cap": rng.choice([1e3, 1e3, 1e6, 10 ** rng.uniform(2, 9), extreme_cap]),
        "market_cap_rank": rng.choice([None, 0, 1, 7]),
        "total_volume": rng.choice([0.0, 500.0, 16_777_217.0, rng.uniform(1, 1e4)]),
        "circulating_supply": rng.choice([1000.0, 1000.0, 1040.0, 1100.0, 0.0]),
        "low_24h": rng.choice([0.5, 1.0, 3.0]),
        "price_change_percentage_24h": rng.choice([0.0, 1.5, rng.uniform(-9, 9)]),
        "atl": rng.choice([0.5, 2.0]),
        "atl_change_percentage": rng.choice([100.0, -100.0]),
        "ath_date": at(days=rng.choice([-400, -365, -30, -1, 20])),
        "atl_date": at(days=rng.choice([-400, -340, 0, 70])),
        "last_updated": _random_timestamp(rng, coin, days),
    }


def _generate_market_history(rng: random.Random) -> list[dict]:
    rows = [_random_snapshot(rng, days=rng.choice([14, 60])) for _ in range(3000)]
    float_fields = [name for name in NUMBER_FIELDS if name != "market_cap_rank"]
    for row in rng.sample(rows, 900):
        row[rng.choice(float_fields)] = rng.choice(EDGE_CASE_NUMBERS)
    for row in rng.sample(rows, 300):
        row[rng.choice(["current_price", "market_cap", "total_volume"])] = rng.choice(
            EDGE_CASE_NUMBERS
        )
    for row in rng.sample(rows, 120):
        row[rng.choice(["gecko_id", *TIME_FIELDS])] = None
    day_offsets = [
        -20_000,
        -19_999.5,
        -3000,
        -1200,
        -130,
        -100,
        -66,
        -65,
        -64,
        -63,
        -30,
        -12,
        -11,
        -10,
    ]
    rows += [
        _random_snapshot(rng, 1) | {"gecko_id": "old", "last_updated": at(days=d)}
        for d in day_offsets
    ]
    rows += [_random_snapshot(rng, 1) | {"gecko_id": "undated", "last_updated": None}]
    rows += [
        _random_snapshot(rng, 1) | {"gecko_id": "unranked", "market_cap": math.nan}
    ]
    rows += (
        rng.sample(rows, 200) + [rows[0]] * 300 + [dict.fromkeys(MARKET_FIELDS)] * 20
    )

    def add_loaded_at(row: dict) -> dict:
        delay = timedelta(hours=rng.choice([-1, 0, 30]))
        return row | {"loaded_at": (row["last_updated"] or at()) + delay}

    return _assign_doc_ids(rng, list(map(add_loaded_at, rows)))


def _random_catalog_entry(rng: random.Random, coin: str | None) -> dict:
    coin_rng = random.Random(str(coin))
    symbols = ["abc", " ABC ", "É", "é", "", None, coin]
    return {
        "gecko_id": coin,
        "symbol": rng.choice([coin_rng] * 9 + [rng]).choice(symbols),
        "name": rng.choice([coin_rng] * 9 + [rng]).choice(NAMES),
        "platforms": rng.choice([coin_rng] * 2 + [rng]).choice(PLATFORMS),
    }


def _generate_catalog_history(rng: random.Random) -> list[dict]:
    coins = [rng.choice([HOT_COIN, rng.choice([None, *COINS[3:]])]) for _ in range(500)]
    rows = [
        _random_catalog_entry(rng, coin)
        | {"loaded_at": _random_timestamp(rng, coin, 14)}
        for coin in coins
    ]
    link_ids = rng.sample(range(100), 40)
    for i, link_id in enumerate(link_ids):
        # Build a chain of coins linked by shared addresses, then of platforms linked by shared coins.
        relisted = {"main": f"0xe{i // 2}", "aux": f"0xe{(i + 1) // 2}"}
        bridged = {f"net-{i}": "0x1", f"net-{i - 1}" if i else "main": f"0xb{link_id}"}
        current = bridged if i < 5 or 7 < i < 10 else {"main": f"0xc{link_id}"}
        for day, platforms in enumerate([relisted, current]):
            overrides = {"platforms": platforms, "loaded_at": at(days=day)}
            rows.append(_random_catalog_entry(rng, f"link-{link_id}") | overrides)
    return _assign_doc_ids(rng, rows)


def _corrupt_record(rng: random.Random, record: dict) -> dict:
    record = dict(record)
    if rng.random() < 0.3:
        key = rng.choice(list(record))
        if rng.random() < 0.2:
            record[rng.choice([key.upper(), "extra"])] = record.pop(key)
        elif key in TIME_FIELDS:
            record[key] = rng.choice(EDGE_CASE_TIMESTAMPS)
        elif key in NUMBER_FIELDS or key == "platforms":
            record[key] = rng.choice(MISTYPED_VALUES)
        else:
            record[key] = rng.choice([None, 12, False, ""])
    return record


def _generate_message_log(rng: random.Random) -> list[dict]:
    payloads = [
        ("markets", _corrupt_record(rng, _random_snapshot(rng, 14))) for _ in range(900)
    ]
    payloads += [
        ("markets", _random_snapshot(rng, 14) | {"last_updated": ts})
        for ts in EDGE_CASE_TIMESTAMPS
    ]
    payloads += [
        ("markets", _random_snapshot(rng, 70) | {"market_cap_rank": rank})
        for rank in MISTYPED_VALUES
    ]
    payloads += [("markets", _random_snapshot(rng, 14) | {"gecko_id": "logged only"})]
    payloads += [
        (
            "lists",
            _corrupt_record(rng, _random_catalog_entry(rng, _random_coin_id(rng))),
        )
        for _ in range(300)
    ]
    payloads += itertools.product(
        ("markets", "lists", "Markets"), MALFORMED_MESSAGE_VALUES
    )
    payloads += rng.sample(payloads, 100)
    rng.shuffle(payloads)
    rows, offsets = [], {}
    for topic, payload in payloads:
        partition = rng.randrange(3)
        base_offset = [0, 2**20 - 50, 2**32 - 50][partition]
        step = rng.choice([1] * 40 + [2, 30, 2**27])
        offsets[topic, partition] = offset = (
            offsets.get((topic, partition), base_offset) + step
        )
        event_time = payload.get("last_updated") if isinstance(payload, dict) else None
        lag = timedelta(seconds=rng.choice([0, 0, 3600, 3600.5, -300, -300.5, 86400]))
        sent_at = (
            event_time
            if isinstance(event_time, datetime)
            else _random_timestamp(rng, _random_coin_id(rng), 14)
        ) + lag
        rows.append(
            message(offset, payload, topic, msg_partition=partition, msg_time=sent_at)
        )
    rows += rng.sample(rows, 100) + [rows[0]] * 100
    rng.shuffle(rows)
    return rows


def _generate_response_body(rng: random.Random, records: list[dict]) -> str:
    api_records = [
        {"id" if k == "gecko_id" else k: v for k, v in record.items()}
        for record in records
    ]
    elements = [_corrupt_record(rng, record) for record in api_records]
    for malformed in rng.sample(MALFORMED_ELEMENTS, rng.choice([0, 1, 3])):
        elements.insert(rng.randrange(len(elements) + 1), malformed)
    json_options = {"ensure_ascii": rng.random() < 0.5, "indent": rng.choice([None, 1])}
    return json.dumps(elements, default=datetime.isoformat, **json_options)


def _generate_crawls(rng: random.Random) -> tuple[list[dict], list[dict]]:
    healthy_body = json.dumps({"region": "b", "gecko_says": HEALTHY_PING})
    bad_pings = [(200, healthy_body.lower()), (503, healthy_body)]
    bad_pings += [(200, f"[{healthy_body}]"), (200, healthy_body + "x")]
    runs, responses = [], []

    def add_responses(
        run_id, crawler, endpoint, make_body, request_no=None, failures=BAD_RESPONSES
    ) -> None:
        for _ in range(rng.choice([0, 1, 1, 2, 2, 3])):
            status, body = (
                (200, make_body()) if rng.random() < 0.6 else rng.choice(failures)
            )
            request = {"run_id": run_id, "crawler": crawler, "endpoint": endpoint}
            response = {
                "fetched_at": at(minutes=rng.randrange(300)),
                "status": status,
                "body": body,
            }
            ids = {"response_id": len(responses), "request_no": request_no}
            responses.append(ids | request | response)

    def make_catalog_body() -> str:
        size = rng.choice([1, 49, 50, 101])
        return _generate_response_body(
            rng, [_random_catalog_entry(rng, _random_coin_id(rng)) for _ in range(size)]
        )

    def make_markets_body() -> str:
        return _generate_response_body(
            rng,
            [
                _random_snapshot(rng, 14) | {"roi": None}
                for _ in range(rng.randrange(15))
            ],
        )

    for run_id in range(24):
        if run_id != 5:
            base_url = f"https://source-{run_id % 3}.example/"
            runs.append(
                {
                    "run_id": run_id,
                    "base_url": base_url,
                    "started_at": _random_timestamp(rng, "", 2),
                }
            )
        add_responses(run_id, "gate", "ping", lambda: healthy_body, failures=bad_pings)
        add_responses(run_id, "lists", "coins/list", make_catalog_body)
        add_responses(run_id, "markets", "coins/list", make_catalog_body)
        for request_no in (0, 1, 2, None):
            add_responses(
                run_id, "markets", "coins/markets", make_markets_body, request_no
            )
    rng.shuffle(responses)
    return runs, responses


def _generate_source_quotes(rng: random.Random) -> list[dict]:
    def make_quote(quote_id: int, source_id: int, fetched_at: datetime) -> dict:
        age = timedelta(
            hours=99 if source_id == 0 else rng.choice([0, 0, 0, 6, 6.001, -1])
        )
        price = rng.choice([100.0] * 9 + [101.0, 106.0, rng.choice(EDGE_CASE_NUMBERS)])
        return {
            "quote_id": quote_id,
            "base_url": f"https://source-{source_id}.example/",
            "fetched_at": fetched_at,
            "gecko_id": (
                "own" if source_id == 2 else rng.choice([*COINS[-4:], HOT_COIN, None])
            ),
            "last_updated": rng.choice([fetched_at - age] * 20 + [None]),
            "current_price": 90.0 if source_id == 1 else price,
        }

    return [
        make_quote(n, rng.randrange(7), at(minutes=30 * rng.randrange(20)))
        for n in range(600)
    ]


def _files(rng: random.Random) -> dict[str, list[dict]]:
    def make_jsonl(count: int, separator: bytes = b"\n") -> bytes:
        snapshots = [
            _corrupt_record(rng, _random_snapshot(rng, 3)) for _ in range(count)
        ]
        return separator.join(
            message(0, snapshot)["msg_value"] for snapshot in snapshots
        )

    valid_zip = make_zip(("notes.txt", b"notes"), ("m.jsonl", make_jsonl(5) + b"\n"))
    uncompressed_zip = make_zip(
        ("ok.jsonl", make_jsonl(2)), ("data", b"intact"), compression=zipfile.ZIP_STORED
    )
    contents = [
        *[
            valid_zip,
            valid_zip,
            valid_zip[:-30],
            uncompressed_zip.replace(b"intact", b"broken"),
            b"",
            b"<html>",
        ],
        make_zip(),
        make_zip(
            ("d/", b""),
            ("d/été b.jsonl", make_jsonl(3, b"\r\n")),
            ("d/empty.jsonl", b""),
        ),
        make_zip(
            ("m.jsonl", make_jsonl(1)),
            ("m.jsonl", b"\n\r\n\xff\n{}\r\r\n \n" + make_jsonl(2)),
        ),
        make_zip(
            ("../out.jsonl", make_jsonl(1)),
            ("/root.jsonl", make_jsonl(1)),
            ("a..b", b"x"),
            ("", b"x"),
        ),
        make_zip(("inner.zip", valid_zip), ("UPPER.JSONL", make_jsonl(1))),
    ]
    paths = ["a/x.zip", "a/y z.zip", "b/données.bin", "top.zip", "c/d/e"]
    paths += ["f/x", "g/x", "h/x.gz", "i/_x"]
    landed_files = {"a/x.zip": b"old", "f/x": b"", "i/_x": b"1", "other": b"2"}
    unsafe_paths = ["", "/etc/x", "a/../x", ".."]
    manifest = [
        {
            "entry_id": entry_id,
            "file_id": f"file-{rng.randrange(len(contents) + 2)}",
            "dest_path": rng.choice(
                paths * 2 + unsafe_paths + [f"own-{entry_id}/x"] * 10
            ),
            "do_overwrite": rng.choice([True, False, None]),
            "do_unzip": rng.choice([True, True, False, None]),
        }
        for entry_id in rng.sample(range(1000), 120)
    ]
    return {
        "remote_files": [
            {"file_id": f"file-{n}", "content": c} for n, c in enumerate(contents)
        ],
        "file_manifest": manifest,
        "landed_files": [
            {"file_path": path, "modified_at": at(), "content": content}
            for path, content in landed_files.items()
        ],
    }
