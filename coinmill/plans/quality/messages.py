"""Checks for invalid messages and offset gaps, which a regular load silently ignores."""

import operator
from collections.abc import Mapping
from contextlib import ExitStack
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.functions.json_text import (
    has_mistyped_value,
    is_json,
    starts_with_object,
    value_type,
)
from coinmill.functions.times import parse_iso_time
from coinmill.operators.messages import (
    Fields,
    flatten,
    cast_to_storage_types,
    decode_message_value,
    to_wire_fields,
    with_metrics,
)
from coinmill.operators.series import Series, with_lag
from coinmill.registry import job
from coinmill.runtime import materialize, run_concurrently
from coinmill.schemas import POSITION_COLUMNS, TIME_FIELDS, TOPIC_FIELDS, TOPICS
from coinmill.sources.inputs import read_input
from coinmill.sources.logs import MessageLog, recorded_log
from coinmill.sources.tables import Table

# Matches the start of a JSON number, boolean, array or object.
_NON_STRING_JSON_PATTERN = r"^(?:[-\d\[{]|true|false)"


def validate(messages: DataFrame, fields: Fields) -> DataFrame:
    """Decode messages and add the first validation failure as ``reason`` (null if valid)."""
    payload = decode_message_value()
    coin_id = F.col("gecko_id")
    time_cols = [F.col(name) for name in fields if name in TIME_FIELDS]
    time_parse_failures = [
        col.isNotNull() & parse_iso_time(col).isNull() for col in time_cols
    ]
    # An id that does not match the pattern must be a string in a valid object, so most messages
    # skip the checks that re-parse the payload.
    has_non_string_id = coin_id.rlike(_NON_STRING_JSON_PATTERN) & (
        value_type(payload, "gecko_id") != "string"
    )
    reason = (
        F.when(F.zeroifnull(F.octet_length("msg_value")) == 0, "no_value")
        .when(coin_id.isNull() & payload.isNull(), "bad_encoding")
        .when(coin_id.isNull() & ~is_json(payload), "not_json")
        .when(coin_id.isNull() & ~starts_with_object(payload), "not_object")
        .when(coin_id.isNull() | (coin_id == "") | has_non_string_id, "no_id")
        .when(has_mistyped_value(payload, to_wire_fields(fields)), "bad_type")
        .when(reduce(operator.or_, time_parse_failures, F.lit(False)), "bad_date")
    )
    flattened = flatten(
        messages, fields, keep=["topic", *POSITION_COLUMNS, "msg_value"]
    )
    return cast_to_storage_types(flattened.withColumn("reason", reason), fields)


def quarantine_messages(
    log: MessageLog, targets: Mapping[str, Table], quarantine: Table
) -> DataFrame:
    """Write decoded valid messages to their topic's table and raw invalid ones to ``quarantine``.

    Returns the quarantined rows. Nothing is committed unless the total output row count matches
    the number of distinct messages.
    """
    spark = quarantine.spark
    is_valid = F.col("reason").isNull()

    def validate_topic(topic: str) -> DataFrame:
        deduplicated = log.read(topic).dropDuplicates(["topic", *POSITION_COLUMNS])
        validated = validate(deduplicated, TOPIC_FIELDS[topic])
        return materialize(
            validated.withColumn("msg_value", F.when(~is_valid, F.col("msg_value")))
        )

    positions = log.read(*targets).select("topic", *POSITION_COLUMNS).distinct()
    expected_count, *validated_dfs = run_concurrently(
        spark, positions.count, *[partial(validate_topic, topic) for topic in targets]
    )
    value_bytes = F.octet_length("msg_value").alias("value_bytes")
    quarantine_cols = "topic", *POSITION_COLUMNS, "reason", "msg_value", value_bytes
    invalid = reduce(
        DataFrame.union,
        [df.filter(~is_valid).select(*quarantine_cols) for df in validated_dfs],
    )
    with ExitStack() as stack:
        actual_count = stack.enter_context(quarantine.replacing(invalid)).count()
        for (topic, table), df in zip(targets.items(), validated_dfs):
            decoded = with_metrics(
                df.filter(is_valid).drop("topic", "msg_value", "reason"), topic
            )
            actual_count += stack.enter_context(table.replacing(decoded)).count()
        if actual_count != expected_count:
            raise RuntimeError(
                f"the tables would hold {actual_count} messages of the log's {expected_count}"
            )
    return quarantine.read()


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive messages in each topic partition."""
    offsets = messages.select("topic", *POSITION_COLUMNS, "msg_time").distinct()
    offset_series = Series(messages, ["topic", "msg_partition"], ["msg_offset"])
    lagged = with_lag(
        offsets, offset_series, previous="msg_offset", time_before="msg_time"
    )
    return lagged.filter(F.col("msg_offset") > F.col("previous") + 1).select(
        "topic",
        "msg_partition",
        (F.col("previous") + 1).alias("first_missing"),
        (F.col("msg_offset") - 1).alias("last_missing"),
        (F.col("msg_offset") - F.col("previous") - 1).alias("lost"),
        "time_before",
        F.col("msg_time").alias("time_after"),
    )


@job
def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that a regular load would store as empty or incomplete rows."""
    targets = {topic: Table.scratch(spark, topic) for topic in TOPICS}
    quarantine = Table.scratch(spark, "message-quarantine")
    return quarantine_messages(recorded_log(spark, data_dir), targets, quarantine).drop(
        "msg_value"
    )


@job
def log_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the message log."""
    return find_offset_gaps(read_input(spark, data_dir, "message_log"))
