"""Explicit schemas for records and input tables. Schemas are never inferred from the data."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MARKETS_TOPIC = "markets"
LISTS_TOPIC = "lists"
TOPICS = (MARKETS_TOPIC, LISTS_TOPIC)

PING_ENDPOINT = "ping"
CATALOG_ENDPOINT = "coins/list"
MARKETS_ENDPOINT = "coins/markets"

# Columns that identify a message within its topic, and the sort key for publish order.
POSITION_COLUMNS = ("msg_partition", "msg_offset")
PUBLISH_ORDER = ("msg_time", *POSITION_COLUMNS)


def record(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Market snapshot fields and their storage types, in column order.
MARKET_FIELDS: dict[str, DataType] = {
    "gecko_id": StringType(),
    "symbol": StringType(),
    "name": StringType(),
    "current_price": DoubleType(),
    "market_cap": DoubleType(),
    "market_cap_rank": IntegerType(),
    "fully_diluted_valuation": DoubleType(),
    "total_volume": FloatType(),
    "high_24h": DoubleType(),
    "low_24h": DoubleType(),
    "price_change_24h": DoubleType(),
    "price_change_percentage_24h": DoubleType(),
    "circulating_supply": FloatType(),
    "total_supply": DoubleType(),
    "max_supply": DoubleType(),
    "ath": DoubleType(),
    "ath_change_percentage": DoubleType(),
    "ath_date": TimestampType(),
    "atl": DoubleType(),
    "atl_change_percentage": DoubleType(),
    "atl_date": TimestampType(),
    "last_updated": TimestampType(),
}
NUMBER_FIELDS = [
    name for name, dtype in MARKET_FIELDS.items() if isinstance(dtype, NumericType)
]
TIME_FIELDS = [
    name for name, dtype in MARKET_FIELDS.items() if isinstance(dtype, TimestampType)
]
METRICS = ("days_from_ath", "days_from_atl", "circulating_movement")

# Catalog entry fields. `platforms` maps each blockchain to the coin's contract address.
CATALOG_FIELDS: dict[str, DataType] = {
    "gecko_id": StringType(),
    "symbol": StringType(),
    "name": StringType(),
    "platforms": MapType(StringType(), StringType()),
}

TOPIC_FIELDS = {MARKETS_TOPIC: MARKET_FIELDS, LISTS_TOPIC: CATALOG_FIELDS}
TOPIC_HISTORY_TABLES = {MARKETS_TOPIC: "market_history", LISTS_TOPIC: "catalog_history"}


def service_key(field_name: str) -> str:
    """Return the JSON key that the API uses for a field."""
    return "id" if field_name == "gecko_id" else field_name


def service_fields(fields: dict[str, DataType]) -> dict[str, DataType]:
    """Return the fields renamed to the API's JSON keys."""
    return {service_key(name): dtype for name, dtype in fields.items()}


def market_fields(*names: str) -> dict[str, DataType]:
    """Return a subset of the market fields, so jobs can decode only what they need."""
    return {name: MARKET_FIELDS[name] for name in names}


PRICE_FIELDS = market_fields("gecko_id", "last_updated", "current_price")
TURNOVER_FIELDS = PRICE_FIELDS | market_fields("total_volume", "circulating_supply")

INPUT_TABLES: dict[str, StructType] = {
    "crawl_runs": record(
        run_id=LongType(), base_url=StringType(), started_at=TimestampType()
    ),
    "api_responses": record(
        response_id=LongType(),
        run_id=LongType(),
        crawler=StringType(),
        endpoint=StringType(),
        request_no=IntegerType(),
        fetched_at=TimestampType(),
        status=IntegerType(),
        body=StringType(),
    ),
    "message_log": record(
        msg_offset=LongType(),
        msg_partition=LongType(),
        topic=StringType(),
        msg_key=BinaryType(),
        msg_value=BinaryType(),
        msg_time=TimestampType(),
        msg_time_type=IntegerType(),
    ),
    "market_history": record(
        doc_id=LongType(), **MARKET_FIELDS, loaded_at=TimestampType()
    ),
    "catalog_history": record(
        doc_id=LongType(), **CATALOG_FIELDS, loaded_at=TimestampType()
    ),
    "file_manifest": record(
        entry_id=LongType(),
        file_id=StringType(),
        dest_path=StringType(),
        do_overwrite=BooleanType(),
        do_unzip=BooleanType(),
    ),
    "remote_files": record(file_id=StringType(), content=BinaryType()),
    "landed_files": record(
        file_path=StringType(), modified_at=TimestampType(), content=BinaryType()
    ),
    "source_quotes": record(
        quote_id=LongType(),
        base_url=StringType(),
        fetched_at=TimestampType(),
        **PRICE_FIELDS
    ),
}
