"""Extract ZIP archives into a table and load the market messages they contain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.functions.paths import is_unsafe_path
from coinmill.operators.archives import (
    UNREADABLE_ARCHIVE,
    read_member_lines,
    read_member_parts,
)
from coinmill.operators.increments import filter_new_rows
from coinmill.operators.messages import build_table_rows
from coinmill.registry import job
from coinmill.runtime import materialize, run_concurrently
from coinmill.schemas import MARKETS_TOPIC
from coinmill.sources.inputs import read_input
from coinmill.sources.tables import Table

MESSAGE_SUFFIX = ".jsonl"


def extract_archives(files: DataFrame, members: Table) -> DataFrame:
    """Write the members of all archives with their content, and return one row per member.

    ``problem`` is 'unsafe_name' for unsafe paths, or 'bad_zip' on an unreadable archive's only row.
    """
    error_reason = F.when(F.col("entry_no") == UNREADABLE_ARCHIVE, "bad_zip").when(
        is_unsafe_path(F.col("member_name")), "unsafe_name"
    )
    member_parts = members.replace(
        read_member_parts(files).withColumn("problem", error_reason)
    )
    return member_parts.filter(F.zeroifnull("part_no") == 0).drop("part_no", "content")


def load_archives(files: DataFrame, markets: Table, unreadable_archives: Table) -> None:
    """Append one market row per non-empty line of the archives' ``.jsonl`` members.

    Rows keep their ``file_id``, ``entry_no`` and ``line_no``. Archives that already have rows in
    ``markets`` are skipped, and those that cannot be read are recorded in ``unreadable_archives``.
    """
    if markets.exists():
        files = files.join(
            markets.read().select("file_id").distinct(), "file_id", "left_anti"
        )
    # One task decompresses each archive, so repartition to parallelize the costlier line decoding.
    chunks = read_member_lines(files, MESSAGE_SUFFIX).repartition(
        "file_id", "entry_no", "first_line_no"
    )
    chunks = materialize(chunks)
    unreadable_ids = chunks.filter(F.col("entry_no") == UNREADABLE_ARCHIVE).select(
        "file_id"
    )
    lines = (
        chunks.filter(~is_unsafe_path(F.col("member_name")))
        .select("file_id", "entry_no", "first_line_no", F.posexplode("lines"))
        .withColumns(
            {
                "line_no": F.col("first_line_no") + F.col("pos"),
                "msg_value": F.col("col"),
            }
        )
        .filter(F.octet_length("msg_value") > 0)
    )
    rows = build_table_rows(
        lines, MARKETS_TOPIC, keep=["file_id", "entry_no", "line_no"]
    )
    run_concurrently(
        files.sparkSession,
        lambda: markets.append(rows),
        lambda: unreadable_archives.append(
            filter_new_rows(unreadable_ids, unreadable_archives, ["file_id"])
        ),
    )


@job
def archive_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ZIP archives into a members table, reporting unreadable archives without failing."""
    files = read_input(spark, data_dir, "remote_files")
    return extract_archives(files, Table.scratch(spark, "members"))


@job
def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the market messages from ZIP archives, preserving each row's lineage."""
    markets = Table.scratch(spark, MARKETS_TOPIC)
    files = read_input(spark, data_dir, "remote_files")
    load_archives(files, markets, Table.scratch(spark, "unreadable-archives"))
    return markets.read()
