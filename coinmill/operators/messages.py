"""JSON encoding and decoding for the catalog and markets topics. No transform here shuffles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType, TimestampType

from coinmill.functions.json_text import parse_object, project_object
from coinmill.functions.metrics import snapshot_metrics
from coinmill.functions.times import parse_iso_time
from coinmill.schemas import (
    CATALOG_FIELDS,
    MARKET_FIELDS,
    MARKETS_TOPIC,
    TOPIC_FIELDS,
    service_key,
)

Fields = Mapping[str, DataType]

# Maps storage types to wire types where the two differ.
_WIRE_TYPES: dict[DataType, DataType] = {
    TimestampType(): StringType(),
    FloatType(): DoubleType(),
}


def decode_message_value() -> Column:
    """Decode ``msg_value`` to a string, or null if it is not valid UTF-8."""
    return F.try_validate_utf8(F.col("msg_value").cast("string"))


def to_wire_fields(fields: Fields) -> Fields:
    """Convert ``fields`` from storage types to wire types."""
    return {name: _WIRE_TYPES.get(dtype, dtype) for name, dtype in fields.items()}


def parse_message_value(fields: Fields) -> Column:
    """Parse ``msg_value`` into a struct of wire types; null unless it is a single JSON object."""
    return parse_object(decode_message_value(), to_wire_fields(fields))


def flatten(messages: DataFrame, fields: Fields, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each message into a row of the ``keep`` columns, then ``fields`` in wire types."""
    # Filters are not pushed down through a generator, so a downstream filter never reparses.
    parsed = messages.select(
        *keep, F.explode(F.array(parse_message_value(fields))).alias("parsed")
    )
    return parsed.select(*keep, *[f"parsed.{name}" for name in fields])


def cast_to_storage_types(df: DataFrame, fields: Fields) -> DataFrame:
    """Parse the timestamp columns in ``fields`` and downcast the float columns to 32 bits."""
    time_cols = [name for name, dtype in fields.items() if dtype == TimestampType()]
    float_cols = [name for name, dtype in fields.items() if dtype == FloatType()]
    return df.withColumns(
        {name: parse_iso_time(F.col(name)) for name in time_cols}
        | {name: F.col(name).cast("float") for name in float_cols}
    )


def decode(messages: DataFrame, fields: Fields, keep: Sequence[str] = ()) -> DataFrame:
    """Decode each message into a row of the ``keep`` columns, then ``fields`` in storage types.

    A malformed message yields null in every field; a missing or mistyped value nulls only its own.
    """
    return cast_to_storage_types(flatten(messages, fields, keep), fields)


def with_metrics(df: DataFrame, topic: str) -> DataFrame:
    """Add the derived columns of a topic's table. Only the markets table has any."""
    return df.withColumns(snapshot_metrics()) if topic == MARKETS_TOPIC else df


def build_table_rows(
    messages: DataFrame, topic: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the rows for a topic's table: all decoded fields, plus derived metrics for markets."""
    return with_metrics(decode(messages, TOPIC_FIELDS[topic], keep), topic)


def build_catalog_message(element: Column) -> Column:
    """Build the message for one object in a catalog response."""
    return project_object(element, {name: service_key(name) for name in CATALOG_FIELDS})


def build_market_message(element: Column, legacy_atl: bool = False) -> Column:
    """Build the message for one object in a market response, passing values through unvalidated.

    ``legacy_atl`` fills ``atl`` from ``ath_change_percentage``, reproducing a bug in early rows.
    """
    source_keys = {name: service_key(name) for name in MARKET_FIELDS}
    if legacy_atl:
        source_keys["atl"] = "ath_change_percentage"
    return project_object(element, source_keys)
