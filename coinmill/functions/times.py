"""UTC date and time arithmetic, based on epoch values to be independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND

_FULL_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)
# ISO 8601 with or without separators; the time may be truncated after any field.
_ISO_TIME_PATTERN = (
    r"^(\d{4})(-?)(\d\d)\2(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)
# The replacement appends a default to every optional field; the pattern strips the unused ones.
_DEFAULTS_REPLACEMENT = "$1-$3-$4T$5_00:$6_00:$7_00.$8_00 $9_Z"
_UNUSED_DEFAULTS_PATTERN = r"(?<=[\dZ])_(?:00|Z)|[_ ]"


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime, as UTC unless it has an offset; null for other input.

    A plain cast would use the session time zone and also accept values like "2024" or "12:30".
    """
    with_defaults = F.regexp_replace(
        F.regexp_replace(text, _ISO_TIME_PATTERN, _DEFAULTS_REPLACEMENT),
        _UNUSED_DEFAULTS_PATTERN,
        "",
    )
    normalized = F.when(text.rlike(_FULL_TIMESTAMP_PATTERN), text).when(
        text.rlike(_ISO_TIME_PATTERN), with_defaults
    )
    return normalized.try_cast("timestamp")


def period_index(timestamp: Column | str, hours: int) -> Column:
    """Return the number of whole periods of ``hours`` between the Unix epoch and ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / (hours * SECONDS_PER_HOUR))


def period_start(timestamp: Column | str, hours: int) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period of ``hours``."""
    return F.timestamp_seconds(
        period_index(timestamp, hours) * (hours * SECONDS_PER_HOUR)
    )


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return period_start(timestamp, hours=1)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, hours=24).cast("int"))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of UTC calendar days from ``start`` to ``end``."""
    return F.datediff(utc_day(end), utc_day(start))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact signed duration from ``start`` to ``end`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed duration from ``start`` to ``end`` in fractional hours."""
    return micros_between(start, end) / MICROS_PER_HOUR


def add_hours(timestamp: Column | str, hours: int) -> Column:
    """Add ``hours`` to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + hours * MICROS_PER_HOUR)
