"""Confusion counts, recall and precision, overall and per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from score_audit.functions.outcomes import OUTCOMES, count_kind
from score_audit.functions.ratios import four_decimal_text, with_recall_precision
from score_audit.operators.outcomes import KIND

COUNT_COLUMNS = ("tp", "fp", "tn", "fn")


def _count_aggs(with_rows: bool) -> list:
    aggs = [F.count(F.lit(1)).cast("long").alias("n_rows")] if with_rows else []
    return aggs + [count_kind(F.col(KIND), k).alias(k.lower()) for k in OUTCOMES]


def outcome_totals(classified: DataFrame, by: Sequence[str] = (), with_rows: bool = False) -> DataFrame:
    """tp, fp, tn, fn (and optionally n_rows) per group of ``by``, or one row overall.

    One aggregation with partial aggregation on every partition, so a group holding a
    large share of the rows is combined map-side before anything is shuffled. Overall
    totals of an empty table are one row of zeros.
    """
    aggs = _count_aggs(with_rows)
    if by:
        return classified.groupBy(*by).agg(*aggs)
    return classified.agg(*aggs)


def outcome_counts(classified: DataFrame) -> DataFrame:
    """Always four rows, TP, FP, TN, FN in that order with ``position`` 1-4; absent ones are 0."""
    totals = outcome_totals(classified)
    rows = [
        F.struct(F.lit(i + 1).cast("long").alias("position"), F.lit(k).alias("classification_type"), F.col(k.lower()).alias("n"))
        for i, k in enumerate(OUTCOMES)
    ]
    return totals.select(F.inline(F.array(*rows)))


def precision_recall(classified: DataFrame) -> DataFrame:
    """One row: the four counts, recall TP/(TP+FN) and precision TP/(TP+FP), 0.0 on a zero denominator."""
    return with_recall_precision(outcome_totals(classified))


def report_rows(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Six ``position, item, value`` rows per row of counts: the four counts as digits,
    then Recall and Precision as exact four-decimal text."""
    tp, fp, tn, fn = (F.col(c) for c in COUNT_COLUMNS)
    items = [
        ("TP", tp.cast("string")),
        ("FP", fp.cast("string")),
        ("TN", tn.cast("string")),
        ("FN", fn.cast("string")),
        ("Recall", four_decimal_text(tp, tp + fn)),
        ("Precision", four_decimal_text(tp, tp + fp)),
    ]
    rows = [
        F.struct(F.lit(i + 1).cast("long").alias("position"), F.lit(name).alias("item"), value.alias("value"))
        for i, (name, value) in enumerate(items)
    ]
    return counts.select(*keys, F.inline(F.array(*rows)))


def confusion_report(classified: DataFrame) -> DataFrame:
    """The six-row report: TP, FP, TN, FN counts, then Recall and Precision text."""
    return report_rows(outcome_totals(classified))


def grouped_outcome_counts(classified: DataFrame, by: Sequence[str], with_ratios: bool = False) -> DataFrame:
    """n_rows and tp, fp, tn, fn per group, optionally with recall and precision."""
    totals = outcome_totals(classified, by, with_rows=not with_ratios)
    return with_recall_precision(totals) if with_ratios else totals
