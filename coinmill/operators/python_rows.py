"""Arrow helpers for running Python where Spark has no built-in: HTTP, ZIP and single-file I/O."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Record = dict[str, Any]

BATCH_ROWS = 10_000
BATCH_BYTES = 16 << 20


def create_small_df(
    spark: SparkSession, records: list[Record], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side records, such as model weights."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def map_records(
    df: DataFrame,
    func: Callable[[Iterator[Record]], Iterable[Record]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each partition's records; fields missing from its output are null.

    Results are returned in size-bounded Arrow batches, regardless of how far one row fans out.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.to_pylist())
        return bounded_batches(func(records), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def bounded_batches(
    records: Iterable[Record], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield batches of up to `BATCH_ROWS` rows, exceeding `BATCH_BYTES` by less than one record."""
    buffer, buffer_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffer_bytes += _estimate_bytes(record)
        if len(buffer) >= BATCH_ROWS or buffer_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _estimate_bytes(value: object) -> int:
    if isinstance(value, bytes | str):
        return 8 + len(value)
    if isinstance(value, dict | list):
        return sum(
            map(_estimate_bytes, value.values() if isinstance(value, dict) else value)
        )
    return 8
