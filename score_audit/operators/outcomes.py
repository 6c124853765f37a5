"""Row-level operators: prediction, outcome tagging, error filters and highlights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from score_audit.functions.outcomes import ERROR_KINDS, OUTCOMES, highlight, outcome, predicted_label
from score_audit.roles import DEFAULT_ROLES, Roles

PREDICTED = "predicted_label"
KIND = "classification_type"
HIGHLIGHT = "highlight"
DERIVED_COLUMNS = (PREDICTED, KIND, HIGHLIGHT)


def _without_derived(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in DERIVED_COLUMNS if c in df.columns])


def _threshold(roles: Roles, threshold) -> object:
    return roles.threshold if threshold is None else threshold


def predict_label(df: DataFrame, roles: Roles = DEFAULT_ROLES, threshold: float | Column | None = None) -> DataFrame:
    """Add ``predicted_label``: 1 when the score reaches the threshold, 0 below, NULL when missing.

    The threshold may be a number or a per-row Column. An existing prediction column is
    replaced, never duplicated.
    """
    t = _threshold(roles, threshold)
    return _without_derived(df).withColumn(PREDICTED, predicted_label(F.col(roles.score), t))


def classify_outcomes(df: DataFrame, roles: Roles = DEFAULT_ROLES, threshold: float | Column | None = None) -> DataFrame:
    """Add ``predicted_label`` and ``classification_type`` (TP, FP, TN, FN or NULL).

    Applied to its own output at another threshold it replaces both derived columns, so
    re-tagging never stacks columns or keeps values from the earlier pass.
    """
    predicted = predict_label(df, roles, threshold)
    return predicted.withColumn(KIND, outcome(F.col(roles.label), F.col(PREDICTED)))


def misclassified_rows(classified: DataFrame) -> DataFrame:
    """Rows the model got wrong: false positives and false negatives."""
    return classified.filter(F.col(KIND).isin(*ERROR_KINDS))


def rows_by_outcome(classified: DataFrame, kind: str) -> DataFrame:
    """Rows of exactly one outcome; the kind must be TP, FP, TN or FN."""
    if kind not in OUTCOMES:
        raise ValueError(f"unknown outcome {kind!r}; expected one of {', '.join(OUTCOMES)}")
    return classified.filter(F.col(KIND) == F.lit(kind))


def highlight_errors(classified: DataFrame) -> DataFrame:
    """Add ``highlight``: red for false negatives, blue for false positives, else NULL."""
    return classified.drop(HIGHLIGHT).withColumn(HIGHLIGHT, highlight(F.col(KIND)))
