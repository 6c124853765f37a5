"""Parsing of typed-in text: payment times, payment methods and requested outcome lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from score_audit.functions.outcomes import OUTCOMES

# Accepted payment-time text: date, a space or 'T', time, and up to six fraction digits.
PAYMENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def parse_payment_time(text: Column) -> Column:
    """Timestamp (without time zone) from payment-time text, NULL for anything else.

    The text is trimmed of spaces first. Other layouts, empty text and impossible dates
    such as 2024-02-30 become NULL instead of failing the job.
    """
    trimmed = F.trim(text)
    # The cast reads the wall-clock value as it is, with no session time zone involved.
    return F.when(trimmed.rlike(PAYMENT_TIME_PATTERN), trimmed.try_cast("timestamp_ntz"))


def to_payment_time(col: Column, data_type: str) -> Column:
    """Payment time as timestamp_ntz from a text, date or timestamp column."""
    if data_type == "string":
        return parse_payment_time(col)
    return col.cast("timestamp_ntz")


def normalize_method(text: Column) -> Column:
    """Payment method without surrounding spaces and tabs, in lower case."""
    return F.lower(F.btrim(text, F.lit(" \t")))


def requested_kinds(outcome_text: Column) -> Column:
    """What a review request asks about, as a struct ``(mode, kinds)``.

    mode is ``all`` for ALL or a NULL request (every user with rows qualifies), ``list``
    for a comma list of TP, FP, TN, FN (kinds holds them), and ``invalid`` for anything
    else, which never qualifies. Case and surrounding spaces do not matter.
    """
    cleaned = F.upper(F.trim(outcome_text))
    items = F.transform(F.split(cleaned, ","), lambda s: F.trim(s))
    known = F.array(*[F.lit(k) for k in OUTCOMES])
    all_known = F.forall(items, lambda s: F.array_contains(known, s))
    mode = (
        F.when(outcome_text.isNull() | (cleaned == "ALL"), F.lit("all"))
        .when(all_known, F.lit("list"))
        .otherwise(F.lit("invalid"))
    )
    return F.struct(mode.alias("mode"), F.when(mode == "list", items).alias("kinds"))
