"""Column expressions shared by the operators."""

from score_audit.functions.buckets import score_bucket, sorted_thresholds, threshold_at, threshold_bin
from score_audit.functions.outcomes import (
    ERROR_KINDS,
    OUTCOMES,
    count_kind,
    highlight,
    outcome,
    outcome_at,
    predicted_label,
    score_missing,
    scorable,
    valid_label,
)
from score_audit.functions.ratios import four_decimal_text, ratio_or_null, ratio_or_zero, with_recall_precision
from score_audit.functions.text import normalize_method, parse_payment_time, requested_kinds, to_payment_time
from score_audit.functions.timeline import days_since_epoch

__all__ = [
    "ERROR_KINDS",
    "OUTCOMES",
    "count_kind",
    "days_since_epoch",
    "four_decimal_text",
    "highlight",
    "normalize_method",
    "outcome",
    "outcome_at",
    "parse_payment_time",
    "predicted_label",
    "ratio_or_null",
    "ratio_or_zero",
    "requested_kinds",
    "score_bucket",
    "score_missing",
    "scorable",
    "sorted_thresholds",
    "threshold_at",
    "threshold_bin",
    "to_payment_time",
    "valid_label",
    "with_recall_precision",
]
