"""Timestamp parsing, arithmetic and UTC bucketing, all independent of the session time zone."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_from_unix_date,
    left,
    length,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    when,
)

MICROS_PER_SECOND = 1_000_000
HOUR = 3_600
DAY = 24 * HOUR

_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_RFC_3339 = (
    rf"\A\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE}:[0-5]\d(?:\.\d+)?(?:Z|[+-]{_HOUR_MINUTE})\z"
)


@cache
def parse_instant(column: str) -> Column:
    """Parse an RFC 3339 timestamp, returning null for other formats and invalid dates."""
    text = col(column)
    # Casting accepts many other formats and rejects offsets over 18 hours, so handle both here.
    local_time = concat(left(text, length(text) - 6), lit("Z")).try_cast("timestamp")
    minutes = text.substr(-5, 2).try_cast("int") * 60 + text.substr(-2, 2).try_cast(
        "int"
    )
    utc_offset_minutes = when(text.substr(-6, 1) == "-", -minutes).otherwise(minutes)
    return (
        when(~text.rlike(_RFC_3339), None)
        .when(text.endswith("Z"), text.try_cast("timestamp"))
        .otherwise(add_seconds(local_time, -60 * utc_offset_minutes))
    )


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds. Adding an interval would follow the session's daylight saving rules."""
    return timestamp_micros(
        unix_micros(ts) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def time_bucket(ts: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing ``ts``, counted from the Unix epoch."""
    epoch_micros = unix_micros(ts)
    bucket_micros = lit(bucket_seconds * MICROS_PER_SECOND)
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, bucket_micros), bucket_micros
    )


def utc_hour(ts: Column | str) -> Column:
    return timestamp_seconds(time_bucket(ts, HOUR) * HOUR)


def utc_day(ts: Column | str) -> Column:
    return date_from_unix_date(time_bucket(ts, DAY).cast("int"))


def utc_week(ts: Column | str) -> Column:
    """Return the date of the Monday that starts the UTC week."""
    return trunc(utc_day(ts), "week")
