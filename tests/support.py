"""Test helpers for building input tables and comparing results."""

import io
import json
import math
import warnings
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from coinmill.runtime import MIN_HOT_KEY_ROWS_SETTING
from coinmill.schemas import INPUT_TABLES
from coinmill.sql import inline_dependencies

SESSION_SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "ERROR",
    "spark.sql.shuffle.partitions": "8",
    # Use a zone with a half-hour UTC offset and DST: results must not depend on the time zone.
    "spark.sql.session.timeZone": "America/St_Johns",
}
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    MIN_HOT_KEY_ROWS_SETTING: "1",
}
NEW_YEAR = datetime(2024, 1, 1, tzinfo=timezone.utc)


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2024-01-01 00:00 UTC."""
    return NEW_YEAR + timedelta(**offset)


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    names: Iterable[str], action: Callable[[str], object]
) -> dict[str, Future]:
    """Run the action for each name in a thread pool, since one small job leaves most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(action, name) for name in names}


def make_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table]))


def make_input_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with an input table's schema. Omitted fields are null."""
    return spark.createDataFrame(make_arrow_table(table, rows), INPUT_TABLES[table])


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are empty."""
    for table in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def append_stream_file(folder: Path, table: str, rows: Iterable[dict]) -> None:
    """Write a new Parquet file to a streaming source directory."""
    folder.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows), folder / f"{len(list(folder.iterdir()))}.parquet"
    )


def read_input_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def message(
    offset: int, value: object, topic: str = "markets", **overrides: object
) -> dict:
    """Build a ``message_log`` row, serializing dicts as JSON and encoding strings as UTF-8."""
    if isinstance(value, dict):
        value = json.dumps(value, default=datetime.isoformat)
    return {
        "msg_offset": offset,
        "msg_partition": 0,
        "topic": topic,
        "msg_value": value.encode() if isinstance(value, str) else value,
        "msg_time": at(seconds=offset % 100_000),
        "msg_time_type": 0,
    } | overrides


def make_response(
    response_id: int, endpoint: str, body: object, **overrides: object
) -> dict:
    """Build an ``api_responses`` row, serializing non-string bodies as JSON."""
    return {
        "response_id": response_id,
        "run_id": 1,
        "crawler": "markets",
        "endpoint": endpoint,
        "fetched_at": at(seconds=response_id),
        "status": 200,
        "body": body if isinstance(body, str) else json.dumps(body),
    } | overrides


def make_zip(
    *members: tuple[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(), zipfile.ZipFile(buffer, "w") as archive:
        warnings.filterwarnings("ignore", "Duplicate name")
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Query a data directory with DuckDB, inlining library SQL files listed in a ``uses`` line."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(inline_dependencies(query)).to_arrow_table()


def to_records(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return (
        result
        if isinstance(result, list)
        else result.to_pylist(maps_as_pydicts="strict")
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values or several as tuples, sorted by all of the DataFrame's columns."""
    rows = sorted(
        to_records(df),
        key=lambda row: [(v is None, v) for v in _to_sortable_values(row)],
    )
    selected = [tuple(row[name] for name in columns) for row in rows]
    return [row[0] for row in selected] if len(columns) == 1 else selected


def _to_sortable_values(row: dict) -> list:
    return [str(sorted(v.items())) if isinstance(v, dict) else v for v in row.values()]


def _sort_key(row: dict) -> tuple:
    cells = _to_sortable_values(row)
    exact_key = [
        (cell is None, cell)
        for cell in (0.0 if isinstance(c, float) else c for c in cells)
    ]
    float_key = [
        (math.isnan(cell), f"{cell + 0.0:.6e}")
        for cell in cells
        if isinstance(cell, float)
    ]
    return exact_key, float_key


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _values_match(left[key], right[key]) for key in left
        )
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert actual.schema.names == expected.schema.names
        assert actual.schema.types == expected.schema.types
    actual, expected = (
        sorted(to_records(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        mismatched_columns = [
            name
            for name in expected_row
            if not _values_match(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n found {actual_row}\nwanted {expected_row}"
        assert list(actual_row) == list(expected_row)
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
