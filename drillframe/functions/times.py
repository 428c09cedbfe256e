"""Timestamp parsing and bucketing, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from drillframe.functions.text import is_full_match

MICROS_PER_SECOND = 1_000_000
HOUR = 3_600
DAY = 24 * HOUR

CLOCK_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_FULL_TIMESTAMP_PATTERN = (
    _DATE_PATTERN + r"T\d\d:\d\d:\d\d(?:\.\d+)?" + _TIMEZONE_PATTERN
)
# ISO 8601 also allows omitting the separators or the seconds.
_SHORT_TIMESTAMP_PATTERN = (
    r"(?!0000)(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d(?:\.\d+)?))?("
    + _TIMEZONE_PATTERN
    + ")"
)


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or a UTC offset, returning null if invalid."""
    with_separators = F.regexp_replace(
        text, _SHORT_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6$7"
    )
    with_seconds = F.regexp_replace(with_separators, ":(?=[Z+-])", ":00")
    return (
        F.when(is_full_match(text, _FULL_TIMESTAMP_PATTERN), text)
        .when(is_full_match(text, _SHORT_TIMESTAMP_PATTERN), with_seconds)
        .try_cast("timestamp_ltz")
    )


def parse_clock_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a timestamp without time zone, returning null if invalid."""
    return F.when(
        is_full_match(text, _DATE_PATTERN + r" \d\d:\d\d:\d\d"),
        text.try_cast("timestamp_ntz"),
    )


def floor_time(timestamp: Column, seconds: int) -> Column:
    """Floor a timestamp to the start of its UTC-aligned bucket of length ``seconds``."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def period_index(timestamp: Column, seconds: int) -> Column:
    """Return a timestamp's bucket index since the Unix epoch, for buckets of length ``seconds``."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time between two timestamps in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND
