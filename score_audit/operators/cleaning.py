"""Input checks: why a row cannot be classified, quarantine, and removal of redeliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from score_audit.roles import DEFAULT_ROLES, Roles

# Reasons in the order they are tested; a row gets the first one that applies.
REASONS = ("label_null", "label_invalid", "score_null", "score_nan", "score_out_of_range", "valid")


def validation_reason(label: Column, score: Column) -> Column:
    """First reason a row cannot be classified, or 'valid'."""
    return (
        F.when(label.isNull(), F.lit("label_null"))
        .when(~label.isin(0, 1), F.lit("label_invalid"))
        .when(score.isNull(), F.lit("score_null"))
        .when(F.isnan(score), F.lit("score_nan"))
        .when((score < 0) | (score > 1), F.lit("score_out_of_range"))
        .otherwise(F.lit("valid"))
    )


def validation_report(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Rows per reason, all six reasons always present. NULL users, times and amounts are
    counted apart from the reasons, over the whole table, and repeated on every row. One
    aggregation, no shuffle of rows."""
    reason = validation_reason(F.col(roles.label), F.col(roles.score))
    aggs = [F.count_if(reason == r).cast("long").alias(f"{r}__n") for r in REASONS]
    missing = {"null_user": roles.entity, "null_time": roles.time, "null_price": roles.amount}
    aggs += [F.count_if(F.col(c).isNull()).cast("long").alias(name) for name, c in missing.items()]
    totals = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(r).alias("reason"),
            F.col(f"{r}__n").alias("n"),
            *missing,
        )
        for r in REASONS
    ]
    return totals.select(F.inline(F.array(*rows)))


def with_reason(df: DataFrame, roles: Roles = DEFAULT_ROLES, reason_col: str = "reason") -> DataFrame:
    """Add the validation reason to every row."""
    return df.withColumn(reason_col, validation_reason(F.col(roles.label), F.col(roles.score)))


def dedupe_deliveries(df: DataFrame, key: str = "txn_id", arrival: str = "ingest_ts", nulls_last: bool = False) -> DataFrame:
    """One row per key: the earliest delivery, all columns unchanged.

    ``min`` over a struct led by the arrival time picks the earliest copy (ties broken by
    the remaining columns, so the result is repeatable) with partial aggregation, so
    copies are combined before the shuffle. ``nulls_last`` prefers copies that have a value.
    """
    ranked = [arrival, *[c for c in df.columns if c not in (key, arrival)]]
    missing = lambda i, c: [F.col(c).isNull().alias(f"_sa_missing_{i}")] if nulls_last else []
    first = F.min(F.struct(*[x for i, c in enumerate(ranked) for x in (*missing(i, c), F.col(c))])).alias("_sa_first")
    picked = df.groupBy(key).agg(first)
    return picked.select(*[F.col(key) if c == key else F.col(f"_sa_first.{c}").alias(c) for c in df.columns])
