"""End-to-end tests for CLI workflows, using synthetic API responses and files."""

import json

import pytest

from coinmill import cli
from coinmill.operators.responses import HEALTHY_PING, PING_KEY
from coinmill.registry import all_jobs
from coinmill.sources.tables import DailyTable, JsonTable, KeyedTable, Table
from tests.support import at, make_response, values, write_tables, make_zip

CATALOG_ENTRY = {"id": "a", "symbol": "a", "name": "A", "platforms": {}}
QUOTE = {"id": "a", "current_price": 2, "last_updated": "2024-01-02T00:00:00Z"}
STORED_ROW = {
    "doc_id": 1,
    "gecko_id": "a",
    "name": "Old",
    "last_updated": at(),
    "loaded_at": at(),
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``~`` to a temporary directory of small input tables."""
    write_tables(
        tmp_path,
        crawl_runs=[{"run_id": 1, "base_url": "https://coins.example/"}],
        api_responses=[
            make_response(1, "ping", {PING_KEY: HEALTHY_PING}),
            make_response(2, "coins/list", [CATALOG_ENTRY], crawler="lists"),
            make_response(3, "coins/list", [CATALOG_ENTRY]),
            make_response(4, "coins/markets", [QUOTE], request_no=0),
        ],
        market_history=[STORED_ROW],
        catalog_history=[STORED_ROW],
        file_manifest=[
            {"entry_id": 1, "file_id": "f", "dest_path": "in/f.zip", "do_unzip": True}
        ],
        remote_files=[
            {"file_id": "f", "content": make_zip(("m.jsonl", b'{"gecko_id": "a"}'))}
        ],
    )
    return lambda command: cli.main(command.replace("~", str(tmp_path)).split())


CRAWL_ARGS = (
    "--runs ~/crawl_runs.parquet --responses ~/api_responses.parquet --folder ~/crawl"
)


def test_list_prints_all_jobs_with_descriptions(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(all_jobs())


def test_run_writes_job_output(spark, run, tmp_path):
    run("run catalog_count --data ~ --output ~/counts")
    assert values(spark.read.parquet(str(tmp_path / "counts")), "entries") == [1, 1]


def test_refresh_with_same_id_is_idempotent(spark, run, tmp_path):
    for _ in range(2):
        run(f"refresh {CRAWL_ARGS} --log ~/log --store ~/store --id night-1")
    assert values(Table(spark, tmp_path / "store/markets").read(), "current_price") == [
        2
    ]
    assert values(Table(spark, tmp_path / "store/lists").read(), "name") == ["A"]


def test_refresh_fails_when_no_run_passes_health_check(run, tmp_path, capsys):
    write_tables(
        tmp_path, crawl_runs=[{"run_id": 1, "base_url": "https://coins.example/"}]
    )
    with pytest.raises(SystemExit, match="no source answered"):
        run(f"refresh {CRAWL_ARGS} --log ~/log --store ~/store")
    assert "admitted: 0, refused: 1" in capsys.readouterr().out


def test_thin_reprice_and_documents_commands_are_idempotent(spark, run, tmp_path):
    history_arg = "--history ~/market_history.parquet"
    for _ in range(2):
        run(f"thin {history_arg} --table ~/thin --archive ~/archive --full-days 0")
        run(f"reprice {history_arg} --table ~/rates --base a")
        run(
            f"documents {history_arg} --catalog ~/catalog_history.parquet --table ~/coins"
        )
    assert values(Table(spark, tmp_path / "thin").read(), "doc_id") == [1]
    assert Table(spark, tmp_path / "rates").exists()
    assert values(JsonTable(spark, tmp_path / "coins").read(), "name", "candles") == [
        ("Old", [])
    ]


def test_live_refresh_builds_input_tables_for_reports(
    spark, run, tmp_path, monkeypatch
):
    def patch_transport(price: float) -> None:
        def transport(url: str) -> tuple[int, bytes]:
            coins = [CATALOG_ENTRY | QUOTE | {"current_price": price}]
            return (
                200,
                json.dumps(
                    coins if "coins/" in url else {PING_KEY: HEALTHY_PING}
                ).encode(),
            )

        monkeypatch.setattr(cli, "HttpTransport", lambda method, headers: transport)

    for run_no, price in enumerate([2, 3]):
        patch_transport(price)
        run(
            "refresh --source https://coins.example --requests-per-second 100"
            f" --folder ~/data --log ~/log-{run_no} --store ~/data --as-history"
        )
    jobs = all_jobs()
    data_dir = str(tmp_path / "data")
    assert values(jobs["daily_candles"](spark, data_dir), "quotes", "close_price") == [
        (1, 3)
    ]
    assert values(jobs["catalog_versions"](spark, data_dir), "name", "loads") == [
        ("A", 2)
    ]
    assert (
        values(jobs["crawl_yield"](spark, data_dir), "admitted", "quotes")
        == [(True, 1)] * 2
    )


def test_all_consumers_load_crawl_output(spark, run, tmp_path):
    run(f"crawl {CRAWL_ARGS} --log ~/log")
    consumers = {
        "loaded/lists": "load --store ~/loaded --topic lists",
        "once/markets": "load-missing --store ~/once",
        "fit/markets": "validate --store ~/fit",
        "ingested": "ingest markets --table ~/ingested",
        "distinct": "dedup --table ~/distinct",
        "late": "route --table ~/live --aside ~/late",
        "enriched": "enrich --table ~/enriched --catalog ~/catalog_history.parquet",
        "sessions": "track sessions --table ~/sessions",
    }
    for table, command in consumers.items():
        run(f"{command} --log ~/log")
        assert values(Table(spark, tmp_path / table).read(), "gecko_id") == ["a"]


def test_merge_upserts_published_responses_into_keyed_table(spark, run, tmp_path):
    run("publish --responses ~/api_responses.parquet --table ~/outbox --log ~/log")
    run(
        "merge catalog --start-from ~/catalog_history.parquet --table ~/catalog --log ~/log"
    )
    catalog = KeyedTable(spark, tmp_path / "catalog", ["gecko_id"])
    assert values(catalog.read_with_outcome(), "name", "outcome") == [("A", "updated")]
    run("export catalog --table ~/catalog --output ~/current")
    assert values(spark.read.parquet(str(tmp_path / "current")), "name") == ["A"]


def test_files_are_downloaded_loaded_and_backfilled(spark, run, tmp_path):
    run(
        "download --manifest ~/file_manifest.parquet --files ~/remote_files.parquet --folder ~/out"
    )
    assert (tmp_path / "out/in/m.jsonl").exists()
    run("load-archives --files ~/remote_files.parquet --table ~/markets")
    run("load-archives --folder ~/out --table ~/markets")
    loaded = values(Table(spark, tmp_path / "markets").read(), "file_id", "gecko_id")
    assert loaded == [("f", "a"), (f"file:{tmp_path}/out/in/f.zip", "a")]
    run("backfill --history ~/market_history.parquet --table ~/daily --day 2024-01-01")
    assert values(DailyTable(spark, tmp_path / "daily").read(), "doc_id") == [1]
