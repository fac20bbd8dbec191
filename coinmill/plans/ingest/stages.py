"""Jobs that expose each intermediate ingestion stage, for tracing messages through the pipeline.

Unless noted otherwise, each job returns one row per delivered message, with its log position.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.functions import metrics
from coinmill.operators.messages import (
    decode,
    flatten,
    parse_message_value,
    build_table_rows,
    decode_message_value,
)
from coinmill.registry import job
from coinmill.schemas import (
    CATALOG_FIELDS,
    LISTS_TOPIC,
    MARKET_FIELDS,
    MARKETS_TOPIC,
    POSITION_COLUMNS,
    PUBLISH_ORDER,
    TIME_FIELDS,
    TOPICS,
    market_fields,
)
from coinmill.sources.logs import recorded_log

PREVIEW_ROWS = 5

_DELIVERIES_PER_MESSAGE = 4
_IDENTITY_FIELDS = market_fields("gecko_id", "symbol", "name")


def get_earliest_messages(messages: DataFrame, count: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``count`` distinct messages of a single topic in publish order.

    The earliest deliveries provide a cutoff timestamp, so later payloads are never read. The cutoff
    is skipped if those deliveries contain too many duplicates.
    """
    deliveries = messages.select(
        F.unix_micros("msg_time").alias("msg_time"), *POSITION_COLUMNS
    )
    earliest = sorted(
        set(deliveries.orderBy(*PUBLISH_ORDER).take(count * _DELIVERIES_PER_MESSAGE))
    )
    if len(earliest) >= count:
        cutoff = F.timestamp_micros(F.lit(earliest[count - 1].msg_time))
        messages = messages.filter(F.col("msg_time") <= cutoff)
    return (
        messages.dropDuplicates(list(POSITION_COLUMNS))
        .orderBy(*PUBLISH_ORDER)
        .limit(count)
    )


def format_decoded_schemas(messages: DataFrame) -> str:
    """Format each topic's target table schema as a tree string."""
    trees = {
        topic: build_table_rows(messages, topic).schema.treeString() for topic in TOPICS
    }
    return "\n".join(tree.replace("root", topic, 1) for topic, tree in trees.items())


def _read_market_messages(
    spark: SparkSession, data_dir: str, *fields: str
) -> DataFrame:
    messages = recorded_log(spark, data_dir).read(MARKETS_TOPIC)
    return decode(messages, market_fields("gecko_id", *fields), keep=POSITION_COLUMNS)


@job
def log_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each topic's first five messages and decoded schema, to check a feed before loading."""
    markets, lists = (
        get_earliest_messages(recorded_log(spark, data_dir).read(topic))
        for topic in TOPICS
    )
    print(format_decoded_schemas(markets))
    messages = markets.union(lists).withColumn(
        "value_bytes", F.octet_length("msg_value")
    )
    return decode(
        messages,
        _IDENTITY_FIELDS,
        keep=["topic", *POSITION_COLUMNS, "msg_time", "value_bytes"],
    )


@job
def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five market messages as they would be written to the target table."""
    earliest = get_earliest_messages(recorded_log(spark, data_dir).read(MARKETS_TOPIC))
    return build_table_rows(earliest, MARKETS_TOPIC, keep=POSITION_COLUMNS)


@job
def log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw messages from the markets topic, starting at the earliest retained offset."""
    return recorded_log(spark, data_dir).read(MARKETS_TOPIC)


@job
def message_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode message values from both topics as strings; invalid UTF-8 becomes null."""
    messages = recorded_log(spark, data_dir).read(*TOPICS)
    return messages.select(
        "topic", *POSITION_COLUMNS, decode_message_value().alias("message")
    )


@job
def market_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse market messages into their 22 fields, before timestamp parsing and downcasting."""
    return flatten(
        recorded_log(spark, data_dir).read(MARKETS_TOPIC),
        MARKET_FIELDS,
        POSITION_COLUMNS,
    )


@job
def catalog_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse catalog messages into three string fields and a platform map."""
    return flatten(
        recorded_log(spark, data_dir).read(LISTS_TOPIC),
        CATALOG_FIELDS,
        POSITION_COLUMNS,
    )


@job
def struct_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the fields shared by both topics, and flag which values are JSON objects."""
    messages = recorded_log(spark, data_dir).read(*TOPICS)
    parsed = messages.select(
        "topic",
        *POSITION_COLUMNS,
        parse_message_value(_IDENTITY_FIELDS).alias("parsed"),
    )
    fields = [f"parsed.{name}" for name in _IDENTITY_FIELDS]
    return parsed.select(
        "topic", *POSITION_COLUMNS, F.isnotnull("parsed").alias("is_object"), *fields
    )


@job
def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the three timestamps in each market message; invalid values become null."""
    return _read_market_messages(spark, data_dir, *TIME_FIELDS)


@job
def narrow_floats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downcast volume and circulating supply to the 32-bit floats used for storage."""
    return _read_market_messages(spark, data_dir, "total_volume", "circulating_supply")


@job
def days_from_ath(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of UTC days since the all-time high for each quote."""
    quotes = _read_market_messages(spark, data_dir, "ath_date", "last_updated")
    return quotes.withColumn("days_from_ath", metrics.days_since_high())


@job
def days_from_atl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of UTC days since the all-time low for each quote."""
    quotes = _read_market_messages(spark, data_dir, "atl_date", "last_updated")
    return quotes.withColumn("days_from_atl", metrics.days_since_low())


@job
def price_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each quote's volume to coins traded, returning null for a null or zero price."""
    quotes = _read_market_messages(spark, data_dir, "current_price", "total_volume")
    return quotes.withColumn("coins_traded", metrics.coins_traded())


@job
def circulating_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quote's turnover as a percentage of circulating supply."""
    quotes = _read_market_messages(
        spark, data_dir, "current_price", "total_volume", "circulating_supply"
    )
    return quotes.withColumn("circulating_movement", metrics.turnover_pct())
