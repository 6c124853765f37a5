"""Ratios of counts and their exact four-decimal text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den as a double, 0.0 when the denominator is 0 (recall and precision in reports)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def ratio_or_null(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when the denominator is 0 (curve points)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def four_decimal_text(num: Column, den: Column) -> Column:
    """Text of num / den with exactly four decimals, the exact ratio rounded half to even.

    Works on the integer counts, not on a double, so ties such as 1/32 = 0.03125 round to
    the even digit (``0.0312``) and 1/20000 gives ``0.0000``. A zero denominator gives
    ``0.0000``. Counts must be non-negative.
    """
    scaled = num.cast("long") * F.lit(10000)
    d = den.cast("long")
    q = F.call_function("div", scaled, d)
    r = scaled - q * d
    twice = r * 2
    rounded = (
        F.when(twice > d, q + 1)
        .when((twice == d) & (q % 2 == 1), q + 1)
        .otherwise(q)
    )
    units = F.when(d == 0, F.lit(0)).otherwise(rounded)
    return F.format_string("%d.%04d", F.call_function("div", units, F.lit(10000)), units % 10000)


def with_recall_precision(counts, zero_on_empty: bool = True):
    """Add recall = tp/(tp+fn) and precision = tp/(tp+fp) to a frame with tp, fp, fn columns."""
    ratio = ratio_or_zero if zero_on_empty else ratio_or_null
    return counts.withColumn("recall", ratio(F.col("tp"), F.col("tp") + F.col("fn"))).withColumn(
        "precision", ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    )
