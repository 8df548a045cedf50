"""Timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, timestamp_micros, unix_micros

from seqframe.functions.numbers import floor_div

MICROS_PER_SECOND = 1_000_000


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from `start` to `end`, rounded down."""
    return floor_div(unix_micros(end) - unix_micros(start), 1000)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Truncate `timestamp` to the start of its epoch-aligned UTC interval of length `seconds`."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS_PER_SECOND)))
