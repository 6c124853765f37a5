"""Time helpers for history charts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000.0


def days_since_epoch(ts: Column) -> Column:
    """Fractional days since 1970-01-01 00:00 of a timestamp without time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts.cast("timestamp_ntz")) / F.lit(_MICROS_PER_DAY)


def micros_since_epoch(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts.cast("timestamp_ntz"))
