"""Price jump alerts, retracted when a late quote or a correction invalidates them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.functions.numbers import relative_change
from coinmill.operators.history import QUOTE_KEY, has_valid_price
from coinmill.operators.increments import with_day_partition, collect_partitions
from coinmill.operators.joins import Lookup
from coinmill.operators.latest import last_per_key
from coinmill.operators.messages import decode
from coinmill.operators.series import quote_series, with_lag
from coinmill.registry import job
from coinmill.runtime import materialize
from coinmill.schemas import (
    MARKETS_TOPIC,
    POSITION_COLUMNS,
    PRICE_FIELDS,
    PUBLISH_ORDER,
)
from coinmill.sources.logs import MessageLog, recorded_log
from coinmill.sources.tables import PARTITION_COLUMN, KeyedTable
from coinmill.streaming.batches import append_unseen_rows, run_stream

ALERT_KEY = QUOTE_KEY
ALERT_SHARE = 0.1

_COIN_DAY_KEY = ["gecko_id", PARTITION_COLUMN]


def find_price_jumps(messages: DataFrame) -> DataFrame:
    """Return quotes whose price moved by more than `ALERT_SHARE` from the coin's previous quote."""
    quotes = last_per_key(messages, QUOTE_KEY, PUBLISH_ORDER, ["current_price"])
    lagged_df = with_lag(
        quotes,
        quote_series(messages),
        previous_at="last_updated",
        previous_price="current_price",
    )
    changes = lagged_df.withColumn(
        "change_share", relative_change("current_price", "previous_price")
    )
    return changes.filter(F.abs("change_share") > ALERT_SHARE)


def _with_day_partition(quotes: DataFrame) -> DataFrame:
    return with_day_partition(quotes, "last_updated")


def _update_calendars(
    calendars: KeyedTable, new_quotes: DataFrame, label: str
) -> DataFrame:
    """Record the days in ``new_quotes``; return each coin's ``touched`` and all quoted ``days``.

    The table stores one row per coin, with the bounds of each range of consecutive days, so it does
    not grow while a coin is quoted daily. Only coins with new quotes are returned.
    """
    coins = (
        _with_day_partition(new_quotes)
        .groupBy("gecko_id")
        .agg(F.collect_set(PARTITION_COLUMN).alias("touched"))
    )
    known_days = F.array().cast("array<int>")
    if calendars.exists():
        coins = coins.join(calendars.read(), "gecko_id", "left")
        day_ranges = F.zip_with(
            "firsts", "lasts", lambda first, last: F.sequence(first, last)
        )
        known_days = F.coalesce(F.flatten(day_ranges), known_days)
    days = F.sort_array(F.array_union(known_days, "touched")).alias("days")
    coins = materialize(
        coins.select("gecko_id", "touched", days, F.size(known_days).alias("n_known"))
    )

    def find_range_bounds(offset: int) -> Column:
        return F.array_except("days", F.transform("days", lambda day: day - offset))

    bounds = find_range_bounds(-1).alias("firsts"), find_range_bounds(+1).alias("lasts")
    changed_coins = coins.filter(F.size("days") > F.col("n_known"))
    calendars.upsert(changed_coins.select("gecko_id", *bounds), label=label)
    return coins


def _days_to_read(coins: DataFrame) -> DataFrame:
    """Return each coin's affected days plus the previous and next quoted days, regardless of gaps.

    Alerts can change on an affected day and on the next quoted day, so those are flagged ``redo``.
    The previous day is read only to supply the preceding quote.
    """
    day_index = F.array_position("days", F.col("day")).cast("int") - 1
    return (
        coins.withColumn("day", F.explode("touched"))
        .withColumn("step", F.explode(F.lit([-1, 0, 1])))
        .groupBy(
            "gecko_id", F.get("days", day_index + F.col("step")).alias(PARTITION_COLUMN)
        )
        .agg((F.max("step") >= 0).alias("redo"))
        .dropna()
    )


def track_alerts(log: MessageLog, target: KeyedTable, every: str | None = None) -> None:
    """Maintain the active alerts in ``target``, keyed by `ALERT_KEY`."""
    journal = target.side_table("journal")
    calendars = target.side_table("calendars", ["gecko_id"])

    def process_batch(batch_df: DataFrame, label: str) -> None:
        messages = decode(batch_df, PRICE_FIELDS, PUBLISH_ORDER).filter(
            has_valid_price()
        )
        new_quotes = append_unseen_rows(messages, "last_updated", journal, label)
        coins = _update_calendars(calendars, new_quotes, label)
        if not target.exists():
            target.upsert(
                _with_day_partition(find_price_jumps(new_quotes)), label=label
            )
            return

        day_lookup = Lookup(_days_to_read(coins), _COIN_DAY_KEY)

        def filter_to_recomputed_days(alerts: DataFrame) -> DataFrame:
            joined_df = day_lookup.join_to(
                _with_day_partition(alerts), spread_by=["last_updated"]
            )
            return joined_df.filter("redo").select(*alerts.columns, PARTITION_COLUMN)

        partitions = collect_partitions(day_lookup.rows)
        quotes = materialize(
            day_lookup.join_to(
                _with_day_partition(journal.read(partitions)),
                POSITION_COLUMNS,
                "left_semi",
            )
        )
        active_alerts = filter_to_recomputed_days(materialize(find_price_jumps(quotes)))
        previous_alerts = filter_to_recomputed_days(target.read(partitions))
        target.upsert(
            active_alerts,
            previous_alerts.join(active_alerts, list(ALERT_KEY), "left_anti"),
            label,
        )

    run_stream(log.stream(MARKETS_TOPIC), target, process_batch, every)


@job
def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a price moves by more than 10 percent from one quote to the next."""
    target = KeyedTable.scratch(spark, "price-alerts", key=ALERT_KEY)
    track_alerts(recorded_log(spark, data_dir), target)
    return target.read()
