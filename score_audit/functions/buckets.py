"""Score buckets for curves and threshold bins for sweeps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from score_audit.functions.outcomes import score_missing


def score_bucket(score: Column, decimal_places: int = 3) -> Column:
    """Score rounded half to even in decimal arithmetic; NULL and NaN give a NULL bucket.

    ``bround`` rounds the shortest decimal form of the double, so 0.5015 gives 0.502 and
    0.0625 gives 0.062.
    """
    return F.when(score_missing(score), F.lit(None).cast("double")).otherwise(
        F.bround(score, decimal_places)
    )


def sorted_thresholds(thresholds: Sequence[float]) -> list[float]:
    """Distinct thresholds in ascending order, rejecting NULL and NaN."""
    values = []
    for t in thresholds:
        if t is None or t != t:
            raise ValueError("thresholds must be numbers, not NULL or NaN")
        values.append(float(t))
    return sorted(set(values))


# Longer grids are searched in an array instead of a tree of generated code.
MAX_TREE_THRESHOLDS = 500


def threshold_array(thresholds: Sequence[float]) -> Column:
    """The thresholds as one constant, however many there are."""
    return F.split(F.lit(",".join(map(repr, thresholds))), ",").cast("array<double>")


def threshold_bin(score: Column, thresholds: Sequence[float]) -> Column:
    """How many of the sorted thresholds the score reaches (``score >= t``).

    A row is predicted positive at the k-th threshold exactly when its bin is at least k,
    so one pass of bins serves every threshold. A row makes about log2(len(thresholds))
    comparisons: in a balanced CASE tree inside generated code, or for a long grid in steps
    of halving length through an array. Apply it only to comparable scores (not NULL, not NaN).
    """
    ts = sorted_thresholds(thresholds)
    if len(ts) > MAX_TREE_THRESHOLDS:
        known = threshold_array(ts)
        steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(ts).bit_length()))])
        return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(known, at + step - 1) <= score, at + step).otherwise(at))

    def build(lo: int, hi: int) -> Column:
        # Thresholds ts[lo:hi] are undecided; every one before lo is reached.
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(score >= F.lit(ts[mid]), build(mid + 1, hi)).otherwise(build(lo, mid))

    return build(0, len(ts))


def threshold_at(k: Column, thresholds: Sequence[float]) -> Column:
    """The k-th (1-based) sorted threshold; NULL outside the grid."""
    return F.get(threshold_array(sorted_thresholds(thresholds)), k.cast("int") - 1)
