"""Repeatable pseudo-random draws computed from row keys, independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_52 = float(2**52)


def uniform(stream_key: Column, field: str, row_id: Column) -> Column:
    """A uniform draw in [0, 1) fixed by (stream key, field name, row id).

    Each field gets its own stream, so draws of one row are independent, and the same
    key always gives the same value whatever the partition layout.
    """
    h = F.xxhash64(stream_key.cast("long"), F.lit(field), row_id.cast("long"))
    return F.shiftrightunsigned(h, 12).cast("double") / F.lit(_TWO_POW_52)


def uniform_int(u: Column, lo: Column, hi: Column) -> Column:
    """Integer uniform in [lo, hi], both included, from a uniform draw u in [0, 1)."""
    return lo + F.floor(u * (hi - lo + 1)).cast("long")


def uniform_real(u: Column, lo: float, hi: float) -> Column:
    """Real uniform in [lo, hi) from a uniform draw u in [0, 1)."""
    return F.lit(lo) + u * F.lit(hi - lo)


def round_half_up(x: Column, places: int) -> Column:
    """x rounded to ``places`` decimals, halves away from zero, as a double."""
    return F.round(x, places).cast("double")
