"""Differences of times without a zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from start to end, both TIMESTAMP_NTZ; a clock change in the
    session's zone does not count."""
    return F.timestamp_diff("MICROSECOND", start, end)


def micros_since_epoch(time: Column | str) -> Column:
    """A TIMESTAMP_NTZ as microseconds from 1970-01-01 00:00:00."""
    return micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), time)
