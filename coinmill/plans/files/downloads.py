"""Process a manifest of download requests.

Requests run in parallel, but the result matches sequential execution in ``entry_id`` order. Each
request, and each member of its archive, is a write whose outcome depends only on earlier writes.
All outcomes are recomputed together until they reach a fixed point, and a file is fetched only once
a request needs it. Finally, only the last write to each path is executed.
"""

import hashlib
import logging
import zipfile
from collections.abc import Iterator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from coinmill.functions.paths import (
    resolve_sibling_path,
    is_unsafe_path,
    normalize_path,
)
from coinmill.operators.archives import PART_BYTES, open_member, list_verified_members
from coinmill.operators.joins import Lookup, salted_join
from coinmill.operators.latest import last_per_key
from coinmill.operators.python_rows import Record, map_records
from coinmill.registry import job
from coinmill.runtime import materialize, new_work_folder
from coinmill.sources.files import FileHost, Folder, TableHost, open_fetched
from coinmill.sources.inputs import read_input

logger = logging.getLogger(__name__)

_WRITTEN_OUTCOMES = ("saved", "unzipped", "bad_zip")
_WRITE_ORDER = ["entry_id", "entry_no"]
_WHOLE_FILE_ENTRY_NO = 0
# Columns populated by fetching a request's file from the host.
_FETCH_METADATA_TYPES = {
    "asked": "boolean",
    "size_bytes": "bigint",
    "sha256": "string",
    "members": "int",
}


def download(manifest: DataFrame, host: FileHost, folder: Folder) -> DataFrame:
    """Download files that are absent or marked for overwriting, and extract archives in place.

    Returns each request's ``outcome``: 'refused' (the path is unsafe, is an ancestor or descendant
    of a file, or cannot be a file in this folder), 'skipped', 'missing' (not on the host), 'saved',
    'unzipped' or 'bad_zip'. Paths that differ only in empty and '.' segments refer to the same
    file. A persistent fetch or write error fails the job; a rerun writes the files still absent.
    """
    dest_path = F.col("dest_path")
    requests = manifest.fillna(False, ["do_overwrite", "do_unzip"]).withColumns(
        {
            "entry_no": F.lit(_WHOLE_FILE_ENTRY_NO),
            "path": F.when(~is_unsafe_path(dest_path), normalize_path(dest_path)),
            **{
                name: F.lit(None).cast(dtype)
                for name, dtype in _FETCH_METADATA_TYPES.items()
            },
        }
    )
    writes = materialize(_init_writes(requests, folder))
    fetched_batches = []
    with Folder.temporary(manifest.sparkSession) as staging:
        while True:
            writes, metrics = _update_outcomes(writes)
            if metrics["unasked"]:
                writes, files = _fetch_pending_files(writes, host, folder, staging)
                fetched_batches.append(files)
            elif not metrics["changed"]:
                break
        if fetched_batches:
            _write(writes, reduce(DataFrame.union, fetched_batches), folder, staging)
    if metrics["bad_zips"]:
        logger.warning(
            "%d downloads are no readable ZIP and stay packed", metrics["bad_zips"]
        )
    return writes.filter(_is_download_request()).select(
        "entry_id",
        "dest_path",
        "outcome",
        *[
            F.when(_is_written(), F.col(name)).alias(name)
            for name in ("size_bytes", "sha256")
        ],
        F.when(F.col("outcome") == "unzipped", F.col("members")).alias("members"),
    )


def _is_download_request() -> Column:
    return F.col("entry_no") == _WHOLE_FILE_ENTRY_NO


def _is_written(outcome_column: str = "outcome") -> Column:
    return F.col(outcome_column).isin(*_WRITTEN_OUTCOMES)


def _write_outcome(
    has_conflict: Column | bool = False, already_written: Column | bool = False
) -> Column:
    """Return a write's outcome given earlier writes, assuming unfetched files exist on the host."""
    state = F.col("state")
    return (
        F.when((state == "blocked") | has_conflict, "refused")
        .when(
            ~F.col("do_overwrite") & ((state == "present") | already_written), "skipped"
        )
        .when(F.col("asked") & F.isnull("sha256"), "missing")
        .when(~F.col("do_unzip"), "saved")
        .when(F.isnotnull("members"), "unzipped")
        .otherwise("bad_zip")
    )


def _init_writes(df: DataFrame, folder: Folder) -> DataFrame:
    return folder.with_states(df).withColumn("outcome", _write_outcome())


def _update_outcomes(writes: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Recompute each outcome from those of earlier writes, and collect convergence metrics."""
    segments = F.split("path", "/")
    sort_key = F.struct(*_WRITE_ORDER)
    prefixes = F.transform(
        segments, lambda _, i: F.array_join(F.slice(segments, 1, i + 1), "/")
    )
    write_prefixes = writes.withColumn("step", F.explode_outer(prefixes))
    is_file = F.col("step") == F.col("path")
    first_writes = (
        write_prefixes.filter(_is_written())
        .groupBy("step")
        .agg(
            F.min(F.when(is_file, sort_key)).alias("file_since"),
            F.min(F.when(~is_file, sort_key)).alias("folder_since"),
        )
    )
    has_conflict = (
        F.when(is_file, F.col("folder_since")).otherwise(F.col("file_since")) < sort_key
    )
    # Each window partition is bounded by the number of path segments in one archive's directory.
    write_window = Window.partitionBy(*_WRITE_ORDER)
    request_window = Window.partitionBy("entry_id")
    candidate_outcome = _write_outcome(
        F.bool_or(has_conflict).over(write_window), F.col("file_since") < sort_key
    )
    is_extracted = F.bool_or(
        _is_download_request() & (F.col("own") == "unzipped")
    ).over(request_window)
    observation = Observation()
    updated_writes = (
        Lookup(first_writes, ["step"])
        .join_to(write_prefixes, spread_by=_WRITE_ORDER, how="left")
        .repartition("entry_id")
        .withColumns({"own": candidate_outcome, "before": F.col("outcome")})
        .filter(F.col("step").eqNullSafe(F.col("path")))
        .withColumn(
            "outcome",
            F.when(_is_download_request() | is_extracted, F.col("own")).otherwise(
                "skipped"
            ),
        )
        .observe(
            observation,
            F.count_if(_is_written() != _is_written("before")).alias("changed"),
            F.count_if(
                _is_download_request() & _is_written() & F.isnull("asked")
            ).alias("unasked"),
            F.count_if(F.col("outcome") == "bad_zip").alias("bad_zips"),
        )
    )
    return materialize(updated_writes.select(*writes.columns)), observation.get


def _fetch_pending_files(
    writes: DataFrame, host: FileHost, folder: Folder, staging: Folder
) -> tuple[DataFrame, DataFrame]:
    """Fetch pending files. Returns the updated writes, including archive members, and the files."""
    may_extract = F.col("do_unzip") & _write_outcome().isin(*_WRITTEN_OUTCOMES)
    fetch_flags = F.bool_or(_is_written()).alias("needed"), F.bool_or(
        may_extract
    ).alias("unpack")
    unfetched = writes.filter(_is_download_request() & F.isnull("asked"))
    to_fetch = Lookup(
        unfetched.groupBy("file_id").agg(*fetch_flags).filter("needed"), ["file_id"]
    )
    files = host.fetch(to_fetch, staging)
    fetch_results = Lookup(
        to_fetch.rows.join(_with_file_metadata(files, staging), "file_id", "left"),
        ["file_id"],
    )

    safe_entries = F.filter(
        "found.entries", lambda entry: ~is_unsafe_path(entry["member_name"])
    )
    metadata_columns = {
        "asked": F.col("needed"),
        "size_bytes": F.col("found.size_bytes"),
        "sha256": F.col("found.sha256"),
        "members": F.array_size(F.array_distinct(safe_entries["member_name"])),
    }
    enriched = fetch_results.join_to(
        writes, spread_by=_WRITE_ORDER, how="left"
    ).withColumns(
        {name: F.coalesce(name, value) for name, value in metadata_columns.items()}
    )
    member_columns = {
        "entry_no": F.col("entry.entry_no"),
        "path": resolve_sibling_path(F.col("path"), F.col("entry.member_name")),
        "do_overwrite": F.lit(True),
        "do_unzip": F.lit(False),
    }
    members = (
        enriched.filter(may_extract)
        .withColumn("entry", F.explode(safe_entries))
        .withColumns(member_columns)
    )
    members = _init_writes(
        members.select(*writes.drop("state", "outcome").columns), folder
    )
    outcome = F.when(_is_written(), _write_outcome()).otherwise(F.col("outcome"))
    updated_writes = enriched.withColumn("outcome", outcome).select(*writes.columns)
    return materialize(updated_writes.unionByName(members)), files


def _with_file_metadata(files: DataFrame, staging: Folder) -> DataFrame:
    """Return each file's size and checksum, plus ``entries`` for valid archives to be extracted."""

    def read_metadata(records: Iterator[Record]) -> Iterator[Record]:
        for file in records:
            with open_fetched(file, staging) as content:
                digest = hashlib.sha256()
                for chunk in iter(partial(content.read, PART_BYTES), b""):
                    digest.update(chunk)
                metadata = {"size_bytes": content.tell(), "sha256": digest.hexdigest()}
                metadata["entries"] = (
                    list_verified_members(content) if file["unpack"] else None
                )
            yield {"file_id": file["file_id"], "found": metadata}

    entries_ddl = "entries array<struct<entry_no int, member_name string>>"
    schema = (
        f"file_id string, found struct<size_bytes bigint, sha256 string, {entries_ddl}>"
    )
    return map_records(files, read_metadata, schema)


def _write(
    writes: DataFrame, files: DataFrame, folder: Folder, staging: Folder
) -> None:
    """Execute only the last write to each path."""

    def save_files(requests: Iterator[Record]) -> Iterator[Record]:
        for request in requests:
            paths = {write["entry_no"]: write["path"] for write in request["writes"]}
            with open_fetched(request, staging) as content:
                if _WHOLE_FILE_ENTRY_NO in paths:
                    folder.save(paths.pop(_WHOLE_FILE_ENTRY_NO), content)
                archive = zipfile.ZipFile(content) if paths else None
                for entry_no, path in paths.items():
                    with open_member(archive, entry_no) as member:
                        folder.save(path, member)
            yield {}

    last_writes = last_per_key(
        writes.filter(_is_written()), ["path"], _WRITE_ORDER, ["file_id", *_WRITE_ORDER]
    )
    write_list = F.collect_list(F.struct("entry_no", "path")).alias("writes")
    requests = materialize(last_writes.groupBy("entry_id", "file_id").agg(write_list))
    requests_with_files = salted_join(
        requests, files, ["file_id"], spread_by=["entry_id"]
    )
    map_records(requests_with_files, save_files, "entry_id bigint").count()


@job
def file_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the download requests against a copy of the landed files, and report each outcome."""
    folder = Folder(new_work_folder(spark, "downloads"))
    folder.save_all(read_input(spark, data_dir, "landed_files"))
    host = TableHost(read_input(spark, data_dir, "remote_files"))
    return download(read_input(spark, data_dir, "file_manifest"), host, folder)


@job
def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requests with a safe path whose file has not landed or is marked for overwriting."""
    manifest = read_input(spark, data_dir, "file_manifest")
    landed = read_input(spark, data_dir, "landed_files")
    landed_paths = landed.select(
        F.col("file_path").alias("dest_path"), F.lit(True).alias("landed")
    )
    joined = salted_join(
        manifest, landed_paths, ["dest_path"], spread_by=["entry_id"], how="left"
    )
    requests = joined.fillna(False, ["do_overwrite", "do_unzip"])
    is_pending = ~is_unsafe_path(F.col("dest_path")) & (
        F.col("do_overwrite") | F.isnull("landed")
    )
    return requests.filter(is_pending).select(*manifest.columns)
