"""The command line. Arguments with credentials can be kept in a file and given as ``@file``."""

import argparse
import logging
import uuid
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coinmill.operators.history import QUOTE_KEY
from coinmill.plans.crawl.crawlers import Publisher
from coinmill.plans.crawl.refresh import Crawled, Refresh
from coinmill.plans.crawl.requests import Batching
from coinmill.plans.files.archives import load_archives
from coinmill.plans.files.downloads import download
from coinmill.plans.ingest.loads import load_missing, load_topics
from coinmill.plans.prices.repricing import reprice
from coinmill.plans.quality.messages import quarantine_messages
from coinmill.plans.store import merges
from coinmill.plans.store.documents import build_documents
from coinmill.plans.store.repairs import backfill_metrics
from coinmill.plans.store.retention import apply_retention
from coinmill.registry import all_jobs
from coinmill.runtime import build_session
from coinmill.schemas import TOPIC_HISTORY_TABLES, TOPICS
from coinmill.sources.files import Folder, TableHost, WebHost, read_archive_files
from coinmill.sources.http import Fetcher, HttpTransport
from coinmill.sources.inputs import input_path, read_files, stream_files
from coinmill.sources.logs import FolderLog, KafkaLog, MessageLog
from coinmill.sources.services import (
    LiveService,
    RecordedService,
    Service,
    create_runs,
    read_response_files,
)
from coinmill.sources.stores import DocumentStore, Store
from coinmill.sources.tables import (
    DailyTable,
    HistoryTable,
    JsonTable,
    KeyedTable,
    Table,
)
from coinmill.streaming import (
    aggregates,
    alerts,
    ingest,
    matching,
    publishing,
    sessions,
)

Arguments = argparse.Namespace

_KAFKA_URI_SCHEME = "kafka://"
_MONGO_URI_SCHEMES = ("mongodb://", "mongodb+srv://")

# The streams that keep a keyed table up to date, each with the table's key.
_STREAMING_JOBS = {
    "latest-quotes": (aggregates.track_latest_quotes, aggregates.LATEST_KEY),
    "hourly-candles": (aggregates.track_hourly_candles, aggregates.CANDLE_KEY),
    "turnover": (aggregates.track_turnover, aggregates.PERIOD_KEY),
    "sessions": (sessions.track_sessions, sessions.SESSION_KEY),
    "alerts": (alerts.track_alerts, alerts.ALERT_KEY),
    "matches": (matching.track_matches, matching.MATCH_KEY),
}
# The batch merges, each with the table's key and the input table that it is started from.
_MERGE_JOBS = {
    "history": (merges.merge_history, QUOTE_KEY, "market_history"),
    "latest": (merges.upsert_latest, merges.COIN_KEY, "market_history"),
    "catalog": (merges.upsert_catalog, merges.COIN_KEY, "catalog_history"),
}
# The keyed tables that store partial aggregates, each with the function that finishes them.
_READERS = {
    "hourly-candles": aggregates.read_candles,
    "turnover": aggregates.read_turnover,
    "sessions": sessions.read_sessions,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("coinmill").setLevel(logging.INFO)
    if args.command == "list":
        for name, job in all_jobs().items():
            print(f"{name:28}{job.__doc__.splitlines()[0]}")
        return
    try:
        args.run(build_session(f"coinmill {args.command}", dict(args.conf)), args)
    except KeyboardInterrupt:
        raise SystemExit("interrupted") from None


def _run(spark: SparkSession, args: Arguments) -> None:
    """Run a named job on a data folder."""
    _write_or_show(all_jobs()[args.job](spark, args.data), args)


def _load(spark: SparkSession, args: Arguments) -> None:
    """Append whole topics from a log to a store."""
    load_topics(
        spark,
        _create_message_log(spark, args),
        _create_target_stores(spark, args, args.topic or TOPICS),
    )


def _load_missing(spark: SparkSession, args: Arguments) -> None:
    """Store the messages whose positions the tables lack; safe to run again after a failure."""
    load_missing(
        _create_message_log(spark, args).read(*TOPICS),
        _get_topic_tables(spark, args.store),
        args.attempt,
    )


def _validate(spark: SparkSession, args: Arguments) -> None:
    """Write the fit messages to one table per topic, and the others to a quarantine table."""
    quarantine = Table(spark, f"{args.store}/quarantine")
    unfit = quarantine_messages(
        _create_message_log(spark, args),
        _get_topic_tables(spark, args.store),
        quarantine,
    )
    unfit.groupBy("topic", "reason").count().show()


def _crawl(spark: SparkSession, args: Arguments) -> None:
    """Check the ping, crawl catalog and markets, and publish both topics."""
    _report_health_check(
        _create_workflow(spark, args).crawl(_register_runs(spark, args))
    )


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Crawl, publish, and load both topics into a store."""
    _report_health_check(
        _create_workflow(spark, args).run(
            _register_runs(spark, args), _create_target_stores(spark, args, TOPICS)
        )
    )


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Publish the records of responses as they land in a folder."""
    responses = stream_files(spark, args.responses, "api_responses")
    publishing.publish_responses(
        responses,
        _create_message_log(spark, args),
        Table(spark, args.table),
        args.every,
    )


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Append a topic's new messages to a table, each exactly once."""
    ingest.ingest_topic(
        _create_message_log(spark, args),
        args.topic,
        Table(spark, args.table),
        args.every,
    )


def _dedup(spark: SparkSession, args: Arguments) -> None:
    """Append each distinct snapshot to a table once, however often it is resent."""
    ingest.ingest_distinct_snapshots(
        _create_message_log(spark, args), Table(spark, args.table), args.every
    )


def _route(spark: SparkSession, args: Arguments) -> None:
    """Append timely market messages to one table, and stale or misdated ones to another."""
    live = Table(spark, args.table)
    aside = Table(spark, args.aside)
    ingest.route_by_timeliness(
        _create_message_log(spark, args), live, aside, args.every
    )


def _enrich(spark: SparkSession, args: Arguments) -> None:
    """Append market messages to a table with their coin's name and platforms."""
    catalog = read_files(spark, args.catalog, "catalog_history")
    ingest.enrich_from_catalog(
        _create_message_log(spark, args), catalog, Table(spark, args.table), args.every
    )


def _track(spark: SparkSession, args: Arguments) -> None:
    """Keep a table of aggregates, alerts or matches up to date with the log."""
    track, key = _STREAMING_JOBS[args.what]
    track(
        _create_message_log(spark, args), KeyedTable(spark, args.table, key), args.every
    )


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Apply the log to a keyed table, which the first run starts from a stored history."""
    merge, key, source = _MERGE_JOBS[args.what]
    stored = read_files(spark, args.start_from, source)
    merge(stored, _create_message_log(spark, args), KeyedTable(spark, args.table, key))


def _export(spark: SparkSession, args: Arguments) -> None:
    """Give the current rows of a table that is tracked or merged into."""
    _, key, *_ = (_STREAMING_JOBS | _MERGE_JOBS)[args.what]
    read = _READERS.get(args.what, KeyedTable.read)
    _write_or_show(read(KeyedTable(spark, args.table, key)), args)


def _download(spark: SparkSession, args: Arguments) -> None:
    """Carry out a manifest of download orders."""
    if args.url:
        host = WebHost(args.url, _create_fetcher(args, args.method))
    else:
        host = TableHost(read_files(spark, args.files, "remote_files"))
    report = download(
        read_files(spark, args.manifest, "file_manifest"), host, Folder(args.folder)
    )
    report.groupBy("outcome").count().show()


def _load_archives(spark: SparkSession, args: Arguments) -> None:
    """Append the market messages inside ZIP archives that a table does not have yet."""
    table = Table(spark, args.table)
    if args.folder:
        files = read_archive_files(spark, args.folder)
    else:
        files = read_files(spark, args.files, "remote_files")
    load_archives(files, table, table.side_table("unreadable"))


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Write a stored history with its metrics by day, or redo single days."""
    history = read_files(spark, args.history, "market_history")
    backfill_metrics(history, DailyTable(spark, args.table), args.day)


def _thin(spark: SparkSession, args: Arguments) -> None:
    """Write a history with its older snapshots thinned out, and archive those left out."""
    history = read_files(spark, args.history, "market_history")
    tables = Table(spark, args.table), Table(spark, args.archive)
    apply_retention(history, *tables, args.full_days, args.hourly_days)


def _reprice(spark: SparkSession, args: Arguments) -> None:
    """Write a history's quotes in units of a base coin."""
    history = read_files(spark, args.history, "market_history")
    Table(spark, args.table).replace(reprice(history, args.base))


def _documents(spark: SparkSession, args: Arguments) -> None:
    """Replace a collection of JSON documents by one document per coin."""
    catalog = read_files(spark, args.catalog, "catalog_history")
    history = read_files(spark, args.history, "market_history")
    JsonTable(spark, args.table).replace(build_documents(catalog, history))


def _report_health_check(crawled: Crawled) -> None:
    n_admitted = crawled.admitted.count()
    print(f"runs admitted: {n_admitted}, refused: {crawled.refused.count()}")
    if not n_admitted:
        raise SystemExit("no source answered its ping, so nothing was crawled")


def _write_or_show(result: DataFrame, args: Arguments) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _create_message_log(spark: SparkSession, args: Arguments) -> MessageLog:
    if args.log.startswith(_KAFKA_URI_SCHEME):
        return KafkaLog(
            spark, args.log.removeprefix(_KAFKA_URI_SCHEME), dict(args.log_option)
        )
    return FolderLog(spark, args.log)


def _create_target_stores(
    spark: SparkSession, args: Arguments, topics: Sequence[str]
) -> dict[str, Store]:
    if args.store.startswith(_MONGO_URI_SCHEMES):
        return {
            topic: DocumentStore(args.store, args.database, topic) for topic in topics
        }
    if args.as_history:
        paths = {
            topic: input_path(args.store, TOPIC_HISTORY_TABLES[topic])
            for topic in topics
        }
        return {topic: HistoryTable(spark, path) for topic, path in paths.items()}
    return _get_topic_tables(spark, args.store, topics)


def _get_topic_tables(
    spark: SparkSession, folder: str, topics: Sequence[str] = TOPICS
) -> dict[str, Table]:
    return {topic: Table(spark, f"{folder.rstrip('/')}/{topic}") for topic in topics}


def _create_fetcher(args: Arguments, method: str = "GET") -> Fetcher:
    transport = HttpTransport(method, dict(args.header))
    return Fetcher(transport, args.connections, args.requests_per_second)


def _register_runs(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.runs:
        return read_files(spark, args.runs, "crawl_runs")
    started = Table(spark, input_path(args.folder, "crawl_runs"))
    return started.append(create_runs(spark, args.source, args.id), args.id)


def _create_service(spark: SparkSession, args: Arguments) -> Service:
    if args.responses:
        return RecordedService(read_files(spark, args.responses, "api_responses"))
    if args.response_files:
        return RecordedService(read_response_files(spark, args.response_files))
    landing = Table(spark, input_path(args.folder, "api_responses"))
    return LiveService(landing, _create_fetcher(args), crawl_id=args.id)


def _create_workflow(spark: SparkSession, args: Arguments) -> Refresh:
    return Refresh(
        _create_service(spark, args),
        Publisher(spark, _create_message_log(spark, args), args.folder),
        Batching(args.batch_size, args.cap),
        legacy_atl=args.legacy_atl,
        refresh_id=args.id,
    )


def _add_key_value_argument(
    parser: argparse.ArgumentParser, flag: str, purpose: str
) -> None:
    def pair(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    parser.add_argument(
        flag, action="append", default=[], type=pair, metavar="K=V", help=purpose
    )


def _output_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a new folder for the result; without it, rows are shown"
    )


def _log_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--log", required=True, help="a folder, or kafka://host:port[,host:port]"
    )
    _add_key_value_argument(parser, "--log-option", "an option for the Kafka connector")


def _store_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--store", required=True, help="a folder, or a mongodb:// address"
    )
    parser.add_argument(
        "--database", default="coins", help="the database within MongoDB"
    )
    parser.add_argument(
        "--as-history",
        action="store_true",
        help="fill the folder's two histories for the reports",
    )


def _tables_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--store", required=True, help="a folder for this command's own tables"
    )


def _stream_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--table", required=True, help="the target; it holds the checkpoint too"
    )
    parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )


def _history_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--history", required=True, help="a market_history table")
    parser.add_argument("--table", required=True, help="the table to write")


def _web_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--connections", type=int, default=Fetcher.connections)
    parser.add_argument(
        "--requests-per-second", type=float, default=Fetcher.requests_per_second
    )
    _add_key_value_argument(parser, "--header", "an HTTP header for every request")


def _crawl_arguments(parser: argparse.ArgumentParser) -> None:
    runs = parser.add_mutually_exclusive_group(required=True)
    runs.add_argument(
        "--source", action="append", help="the root URL of a service to crawl now"
    )
    runs.add_argument("--runs", help="a crawl_runs table")
    parser.add_argument(
        "--folder", required=True, help="for runs, responses, outbox and rejects"
    )
    replay = parser.add_mutually_exclusive_group()
    replay.add_argument(
        "--responses", help="replay an api_responses table instead of calling"
    )
    replay.add_argument(
        "--response-files", help="replay a folder of saved bodies instead"
    )
    parser.add_argument(
        "--batch-size", type=int, default=Batching.size, help="ids per request"
    )
    parser.add_argument(
        "--cap", type=int, help="ask only for this many entries of each catalog"
    )
    parser.add_argument(
        "--legacy-atl", action="store_true", help="fill atl as early rows have it"
    )
    parser.add_argument(
        "--id", default=uuid.uuid4().hex, help="repeat an id to resume that run"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "coinmill", description=__doc__, fromfile_prefix_chars="@"
    )
    _add_key_value_argument(parser, "--conf", "a Spark setting")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named jobs.")

    def command(run: Callable, *shared: Callable) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_").replace("_", "-")
        subparser = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        subparser.set_defaults(run=run)
        for add_arguments in shared:
            add_arguments(subparser)
        return subparser

    run = command(_run, _output_arguments)
    run.add_argument("job", choices=all_jobs(), metavar="job")
    run.add_argument("--data", required=True, help="the folder with the input tables")

    load = command(_load, _log_arguments, _store_arguments)
    load.add_argument("--topic", choices=TOPICS, action="append", help="default: both")
    command(_load_missing, _log_arguments, _tables_arguments).add_argument(
        "--attempt",
        type=int,
        default=1,
        help="the number that new rows are marked with",
    )
    command(_validate, _log_arguments, _tables_arguments)

    command(_crawl, _crawl_arguments, _web_arguments, _log_arguments)
    command(
        _refresh, _crawl_arguments, _web_arguments, _log_arguments, _store_arguments
    )

    publish = command(_publish, _log_arguments, _stream_arguments)
    publish.add_argument(
        "--responses", required=True, help="a folder of api_responses files"
    )
    from_log = _log_arguments, _stream_arguments
    command(_ingest, *from_log).add_argument("topic", choices=TOPICS)
    command(_dedup, *from_log)
    command(_route, *from_log).add_argument(
        "--aside", required=True, help="for untimely messages"
    )
    command(_enrich, *from_log).add_argument(
        "--catalog", required=True, help="a catalog_history"
    )
    command(_track, *from_log).add_argument("what", choices=_STREAMING_JOBS)

    merge = command(_merge, _log_arguments)
    merge.add_argument("what", choices=_MERGE_JOBS)
    merge.add_argument("--table", required=True)
    merge.add_argument(
        "--start-from", required=True, help="market_history or catalog_history"
    )

    export = command(_export, _output_arguments)
    export.add_argument("what", choices=_STREAMING_JOBS | _MERGE_JOBS)
    export.add_argument("--table", required=True)

    orders = command(_download, _web_arguments)
    orders.add_argument("--manifest", required=True, help="a file_manifest table")
    orders.add_argument(
        "--folder", required=True, help="the folder that files are saved in"
    )
    orders.add_argument("--method", default="GET", choices=["GET", "POST"])
    host = orders.add_mutually_exclusive_group(required=True)
    host.add_argument("--url", help="a download address with {file_id} in it")
    host.add_argument("--files", help="a remote_files table to take the files from")

    archives = command(_load_archives)
    archives.add_argument("--table", required=True)
    origin = archives.add_mutually_exclusive_group(required=True)
    origin.add_argument("--folder", help="a folder with .zip files")
    origin.add_argument("--files", help="a remote_files table")

    backfill = command(_backfill, _history_arguments)
    backfill.add_argument(
        "--day", type=date.fromisoformat, action="append", help="default: all"
    )

    thin = command(_thin, _history_arguments)
    thin.add_argument(
        "--archive", required=True, help="the table for the rows left out"
    )
    thin.add_argument(
        "--full-days", type=int, default=7, help="keep all rows below this age"
    )
    thin.add_argument(
        "--hourly-days", type=int, default=30, help="keep hourly rows below this age"
    )
    command(_reprice, _history_arguments).add_argument(
        "--base", help="default: the most quoted"
    )
    command(_documents, _history_arguments).add_argument(
        "--catalog", required=True, help="a catalog_history table"
    )
    return parser
