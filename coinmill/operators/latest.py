"""Deduplication to the latest row or value per key.

These use aggregates rather than window functions: partial aggregation runs before the shuffle, so
even a heavily skewed key shuffles only one row per task.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampType,
)

_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampType)


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], columns: Collection[str]
) -> DataFrame:
    """Return the last row for each key, as ordered by ``order_by``.

    The output has any key columns not listed in ``columns``, followed by ``columns``. ``order_by``
    must break all ties between distinct rows and, if it is a single column, must be non-null.
    """
    schema = df.schema
    value_cols = [name for name in columns if name not in key]
    grouped = df.groupBy(*key)
    if len(order_by) == 1 and all(
        isinstance(schema[name].dataType, _FIXED_WIDTH_TYPES) for name in value_cols
    ):
        # With no structs or strings in the buffer, Spark uses hash rather than sort aggregation.
        latest = grouped.agg(
            *[F.max_by(name, order_by[0]).alias(name) for name in value_cols]
        )
    else:
        latest_struct = F.max_by(F.struct(*value_cols), F.struct(*order_by))
        latest = grouped.agg(latest_struct.alias("last")).select(*key, "last.*")
    return latest.select(*[name for name in key if name not in columns], *columns)


def last_non_empty_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], columns: Collection[str]
) -> DataFrame:
    """Return the last non-null, non-empty value per key and column, as ordered by ``order_by``.

    Nulls in ``order_by`` sort first.
    """
    schema = df.schema
    sort_key = F.struct(*order_by)

    def last_non_empty(name: str) -> Column:
        value = F.col(name)
        has_value = (
            value != "" if schema[name].dataType == StringType() else value.isNotNull()
        )
        return F.max_by(value, F.when(has_value, sort_key)).alias(name)

    return df.groupBy(*key).agg(
        *[last_non_empty(name) for name in columns if name not in key]
    )
