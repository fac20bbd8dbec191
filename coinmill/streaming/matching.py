"""Streaming as-of join of market messages to their coin's most recent catalog message.

A stream-stream outer join would need a watermark to emit unmatched rows. Instead, each market
message is written immediately, matched or not, and updated if a better match arrives later.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.functions.times import add_hours
from coinmill.operators.increments import with_day_partition, collect_partitions
from coinmill.operators.joins import Lookup
from coinmill.operators.messages import decode
from coinmill.operators.series import as_of_join
from coinmill.registry import job
from coinmill.runtime import materialize
from coinmill.schemas import (
    LISTS_TOPIC,
    MARKETS_TOPIC,
    POSITION_COLUMNS,
    PUBLISH_ORDER,
    TOPICS,
    market_fields,
)
from coinmill.sources.logs import MessageLog, recorded_log
from coinmill.sources.tables import PARTITION_COLUMN, KeyedTable, Table
from coinmill.streaming.batches import append_unseen_rows, run_stream

MATCH_KEY = POSITION_COLUMNS
MATCH_HOURS = 24

_FIELDS = market_fields("gecko_id", "name", "current_price")


def _filter_by_topic(messages: DataFrame, topic: str) -> DataFrame:
    return messages.filter(F.col("topic") == topic)


def match_listings(markets: DataFrame, listings: DataFrame) -> DataFrame:
    """Join each market message to its coin's latest catalog message in the prior `MATCH_HOURS`."""
    quotes = markets.select(*POSITION_COLUMNS, "gecko_id", "msg_time", "current_price")
    joined_df = as_of_join(
        quotes,
        "msg_time",
        listings,
        [*PUBLISH_ORDER, "name"],
        key=["gecko_id"],
        spread_by=POSITION_COLUMNS,
    )
    entry = F.when(
        F.col("entry.msg_time") >= add_hours("msg_time", -MATCH_HOURS), F.col("entry")
    )
    return joined_df.select(
        *quotes.columns,
        entry["msg_partition"].alias("list_partition"),
        entry["msg_offset"].alias("list_offset"),
        entry["msg_time"].alias("list_time"),
        entry["name"].alias("catalog_name"),
    )


def _read_match_candidates(
    journal: Table, topic: str, messages: DataFrame, day_offset: int
) -> DataFrame:
    """Read a topic's journal rows for each message's coin, on its day or ``day_offset`` from it."""
    partition_col = F.explode(
        F.array(F.col(PARTITION_COLUMN), F.col(PARTITION_COLUMN) + day_offset)
    ).alias(PARTITION_COLUMN)
    coin_days = (
        with_day_partition(messages, "msg_time")
        .select("gecko_id", partition_col)
        .distinct()
    )
    day_lookup = Lookup(coin_days, ["gecko_id", PARTITION_COLUMN])
    candidates = with_day_partition(
        _filter_by_topic(journal.read(collect_partitions(day_lookup.rows)), topic),
        "msg_time",
    )
    return day_lookup.join_to(
        candidates, spread_by=POSITION_COLUMNS, how="left_semi"
    ).drop(PARTITION_COLUMN)


def track_matches(
    log: MessageLog, target: KeyedTable, every: str | None = None
) -> None:
    """Upsert each market message and its current best match into ``target`` by `MATCH_KEY`."""
    journal = target.side_table("journal")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        decoded_df = decode(batch_df, _FIELDS, keep=["topic", *PUBLISH_ORDER]).dropna(
            subset="gecko_id"
        )
        new_df = append_unseen_rows(
            decoded_df,
            "msg_time",
            journal,
            label,
            position=["topic", *POSITION_COLUMNS],
        )
        markets = _filter_by_topic(new_df, MARKETS_TOPIC)
        listings = _filter_by_topic(new_df, LISTS_TOPIC)
        if target.exists():
            markets_to_rematch = _read_match_candidates(
                journal, MARKETS_TOPIC, listings, +1
            )
            markets = materialize(
                markets.unionByName(markets_to_rematch).dropDuplicates(
                    list(POSITION_COLUMNS)
                )
            )
            listings = _read_match_candidates(journal, LISTS_TOPIC, markets, -1)
        target.upsert(
            with_day_partition(match_listings(markets, listings), "msg_time"),
            label=label,
        )

    run_stream(log.stream(*TOPICS), target, process_batch, every)


@job
def stream_topic_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each market message with its coin's latest catalog message in the prior 24 hours."""
    target = KeyedTable.scratch(spark, "topic-matches", key=MATCH_KEY)
    track_matches(recorded_log(spark, data_dir), target)
    return target.read()
