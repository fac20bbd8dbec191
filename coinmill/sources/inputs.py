"""Readers for input tables, each stored as a ``<table>.parquet`` file or directory."""

import re

from pyspark.sql import DataFrame, SparkSession

from coinmill.schemas import INPUT_TABLES
from coinmill.sources.storage import Storage
from coinmill.sources.tables import Table

# Caps micro-batch size during backlog processing, so a failure loses minutes of work, not hours.
BATCH_BYTES_PER_CORE = 512 << 20


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from the data directory."""
    return read_files(spark, input_path(data_dir, table_name), table_name)


def read_files(
    spark: SparkSession, path: str, table_name: str, **options: object
) -> DataFrame:
    """Read a Parquet path, or the current snapshot of a `Table`, using the declared schema."""
    schema = INPUT_TABLES[table_name]
    table = Table(spark, path)
    paths = table.folders() if table.exists() else [path]
    return (
        spark.read.schema(schema)
        .options(**options)
        .parquet(*paths)
        .select(*schema.names)
    )


def stream_files(
    spark: SparkSession,
    path: str,
    table_name: str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet file, or files as they arrive in a directory, using the declared schema."""
    num_cores = spark.sparkContext.defaultParallelism
    batch_bytes = max_bytes_per_batch or BATCH_BYTES_PER_CORE * num_cores
    reader = spark.readStream.schema(INPUT_TABLES[table_name]).options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    )
    if not Storage(spark, path).is_file(path):
        # By default, Spark ignores files that are more than a week older than the newest one.
        return reader.option("maxFileAge", "36500d").parquet(path)
    # The streaming file source only accepts directories and globs, so convert the path to a glob.
    return reader.parquet(re.sub(r"(.)\Z", r"[\1]", path))
