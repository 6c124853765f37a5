"""Column expressions that turn a score and a true label into a prediction and an outcome."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outcome codes in report order: true positive, false positive, true negative, false negative.
OUTCOMES = ("TP", "FP", "TN", "FN")

# The two kinds of error a reviewer looks at.
ERROR_KINDS = ("FP", "FN")


def as_column(value) -> Column:
    """A Column stays as it is; a Python value becomes a literal."""
    return value if isinstance(value, Column) else F.lit(value)


def score_missing(score: Column) -> Column:
    """True when the score cannot be compared: NULL or NaN.

    Spark orders NaN above every number, so ``NaN >= t`` would be true; a NaN score must
    give no prediction instead.
    """
    return score.isNull() | F.isnan(score)


def predicted_label(score: Column, threshold) -> Column:
    """1 when the unrounded score reaches the threshold, 0 below it, NULL for NULL or NaN."""
    t = as_column(threshold)
    return (
        F.when(score_missing(score), F.lit(None).cast("int"))
        .when(score >= t, F.lit(1))
        .otherwise(F.lit(0))
    )


def outcome(label: Column, predicted: Column) -> Column:
    """TP, FP, TN or FN from a 0/1 label and a 0/1 prediction; NULL for anything else."""
    return (
        F.when((label == 1) & (predicted == 1), F.lit("TP"))
        .when((label == 0) & (predicted == 1), F.lit("FP"))
        .when((label == 0) & (predicted == 0), F.lit("TN"))
        .when((label == 1) & (predicted == 0), F.lit("FN"))
    )


def outcome_at(label: Column, score: Column, threshold) -> Column:
    """Outcome of a row at a threshold, straight from the label and the score."""
    return outcome(label, predicted_label(score, threshold))


def highlight(kind: Column) -> Column:
    """Review colour of a row: red for a missed fraud (FN), blue for a false alarm (FP)."""
    return F.when(kind == "FN", F.lit("red")).when(kind == "FP", F.lit("blue"))


def valid_label(label: Column) -> Column:
    """True when the label is a usable 0 or 1."""
    return label.isin(0, 1)


def scorable(label: Column, score: Column) -> Column:
    """Rows that get an outcome at every threshold: a 0/1 label and a comparable score."""
    return valid_label(label) & ~F.coalesce(score_missing(score), F.lit(True))


def count_kind(kind_col: Column, kind: str) -> Column:
    """Count of rows whose outcome is ``kind``, as a long (0 when there are none)."""
    return F.count_if(kind_col == kind).cast("long")
