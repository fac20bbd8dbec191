"""Generate a synthetic skewed dataset in which individual hot keys hold a third of each table.

In the history tables and the message log, a third of the rows are a burst for one coin within a few
minutes, a third are duplicates of one row, and the rest are spread over many coins. A third of
those coins share a ticker, platform, contract and market cap. A third of the runs share a source.
"""

import random

from coinmill.operators.responses import HEALTHY_PING, PING_KEY
from tests.support import at, message, make_response, make_zip

NUM_ROWS = 18_000
NUM_COINS = 3000


def generate_skewed_tables() -> dict[str, list[dict]]:
    rng = random.Random(1)
    snapshots = [_make_snapshot(rng, index) for index in range(NUM_ROWS)]
    entries = [_make_catalog_entry(index) for index in range(NUM_ROWS)]
    return {
        "market_history": [
            row | _make_load_metadata(index) for index, row in enumerate(snapshots)
        ],
        "catalog_history": [
            row | _make_load_metadata(index) for index, row in enumerate(entries)
        ],
        "message_log": _make_messages(snapshots, "markets")
        + _make_messages(entries, "lists"),
        **_generate_crawls(),
        **_files(),
    }


def _get_coin_id(index: int) -> str:
    return ["burst", "copied", f"coin-{index // 3 % NUM_COINS}"][index % 3]


def _time(index: int):
    return [
        at(days=44, milliseconds=index),
        at(days=44),
        at(days=44 + index // 3 // NUM_COINS),
    ][index % 3]


def _is_common(index: int) -> bool:
    return index % 9 == 2


def _make_load_metadata(index: int) -> dict:
    return {"doc_id": index, "loaded_at": _time(index)}


def _make_snapshot(rng: random.Random, index: int) -> dict:
    metric_value = (
        1.0
        if _get_coin_id(index) == "copied" or _is_common(index)
        else rng.uniform(1, 2)
    )
    columns = ["current_price", "market_cap", "total_volume", "circulating_supply"]
    metrics = dict.fromkeys([*columns, "price_change_percentage_24h"], metric_value)
    return {"gecko_id": _get_coin_id(index), "last_updated": _time(index), **metrics}


def _make_catalog_entry(index: int) -> dict:
    coin = _get_coin_id(index)
    key = "common" if _is_common(index) else coin
    return {
        "gecko_id": coin,
        "symbol": key,
        "name": coin * 2,
        "platforms": {key: "0x0"},
    }


def _make_messages(payloads: list[dict], topic: str) -> list[dict]:
    offsets = [
        1 if _get_coin_id(index) == "copied" else index
        for index in range(len(payloads))
    ]
    return [
        message(offset, payloads[offset], topic, msg_time=_time(offset))
        for offset in offsets
    ]


def _generate_crawls() -> dict[str, list[dict]]:
    runs, responses = [], []

    def add_response(
        run_id: int, endpoint: str, body: object, **overrides: object
    ) -> None:
        responses.append(
            make_response(len(responses), endpoint, body, run_id=run_id, **overrides)
        )

    for run_id in range(NUM_COINS):
        base_url = f"https://source-{run_id if run_id % 3 else 0}.example/"
        runs.append({"run_id": run_id, "base_url": base_url, "started_at": at()})
        quote = {"current_price": 1, "last_updated": "2024-01-01"}
        listings = [
            {"id": coin, "symbol": "", "name": coin, "platforms": {}, **quote}
            for coin in ("burst", f"coin-{run_id}")
        ]
        add_response(run_id, "ping", {PING_KEY: HEALTHY_PING})
        add_response(run_id, "coins/list", listings)
        # Repeat these responses for run 0, making it a hot key with a third of all responses.
        for target_run_id in (run_id, 0):
            add_response(target_run_id, "coins/list", listings, crawler="lists")
            add_response(target_run_id, "coins/markets", listings, request_no=0)
    return {"crawl_runs": runs, "api_responses": responses}


def _files() -> dict[str, list[dict]]:
    manifest = [
        {
            "entry_id": entry_id,
            "file_id": "popular" if entry_id % 3 == 0 else f"file-{entry_id}",
            "dest_path": (
                "contested" if entry_id % 3 == 1 else f"drop-{entry_id % 500}/file"
            ),
            "do_overwrite": True,
            "do_unzip": True,
        }
        for entry_id in range(2 * NUM_COINS)
    ]
    remote_files = [{"file_id": "popular", "content": make_zip(("m.jsonl", b"{}"))}]
    return {"file_manifest": manifest, "remote_files": remote_files}
