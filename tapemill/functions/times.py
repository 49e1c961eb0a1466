"""Epoch-aligned windows and UTC calendar fields, computed from epoch values regardless of the session time zone."""

import re
from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    greatest,
    least,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    try_add,
    try_multiply,
    unix_micros,
    unix_seconds,
)

MINUTE, HOUR, DAY = 60, 3_600, 86_400
MICROS_PER_SECOND = 1_000_000

# About 160,000 years.
_MAX_SORTABLE_MICROS = 5 * 10**18

_UNIT_SECONDS = {"s": 1, "m": MINUTE, "h": HOUR, "d": DAY}


def size_seconds(size: str) -> int:
    """Parse a window size such as ``30s``, ``5m``, ``1h`` or ``1d`` into seconds."""
    match = re.fullmatch(r"([1-9]\d*)([smhd])", size)
    if match is None:
        raise ValueError(
            f"{size!r} is not a window size; write it like 30s, 5m, 1h or 1d."
        )
    return int(match[1]) * _UNIT_SECONDS[match[2]]


def _seconds_to_micros(seconds: Column | int) -> Column:
    return lit(seconds).cast("long") * MICROS_PER_SECOND


def floor_time(time: Column | str, seconds: Column | int) -> Column:
    """Return the start of the epoch-aligned window of length ``seconds`` that contains ``time``."""
    micros = unix_micros(time)
    return timestamp_micros(micros - pmod(micros, _seconds_to_micros(seconds)))


def add_seconds(time: Column | str, seconds: Column | int) -> Column:
    return timestamp_micros(unix_micros(time) + _seconds_to_micros(seconds))


def window_end(time: Column | str, seconds: Column | int) -> Column:
    """Return the exclusive end of the epoch-aligned window of length ``seconds`` that contains ``time``."""
    return add_seconds(floor_time(time, seconds), seconds)


def from_epoch_millis(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp, or return null on overflow."""
    return timestamp_micros(try_multiply(millis, lit(1_000)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def time_sort_key(time: Column | str, position: Column | str) -> Column:
    """Build a single numeric sort key that orders by time and then by log position.

    Unlike a struct it has a fixed width, so Spark can use hash aggregation instead of sort aggregation.
    """
    micros = greatest(
        least(unix_micros(time), lit(_MAX_SORTABLE_MICROS)), lit(-_MAX_SORTABLE_MICROS)
    )
    return try_add(micros * lit(Decimal(2**64)), position)


def utc_date(time: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(time) / DAY).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return floor(pmod(unix_seconds(time), lit(DAY)) / HOUR).cast("int")


def utc_week_start(time: Column | str) -> Column:
    """Return the date of the Monday that starts the UTC week."""
    return trunc(utc_date(time), "week")


def utc_midnight(day: date) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return timestamp_seconds(lit((day - date(1970, 1, 1)).days * DAY))
