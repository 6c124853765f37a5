"""Per-user views: who the model got wrong, their histories, extents and chart segments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from score_audit.functions.outcomes import ERROR_KINDS, OUTCOMES, count_kind
from score_audit.functions.timeline import days_since_epoch
from score_audit.operators.joins import keep_matching
from score_audit.operators.ordering import global_positions, sequence_over_time, sequence_within
from score_audit.operators.outcomes import KIND
from score_audit.roles import DEFAULT_ROLES, Roles, orderable_columns

def _check_kinds(kinds: Sequence[str]) -> list[str]:
    kinds = list(kinds)
    unknown = [k for k in kinds if k not in OUTCOMES]
    if not kinds or unknown:
        raise ValueError(f"kinds must be among {', '.join(OUTCOMES)}, got {kinds!r}")
    return kinds


def error_entities(classified: DataFrame, roles: Roles = DEFAULT_ROLES, kinds: Sequence[str] = ERROR_KINDS) -> DataFrame:
    """Distinct users with at least one row of each kind, listed per kind in text order.

    Ids are compared and sorted as text by code point ('10' before '2'); NULL ids form no
    entity. A user can be listed under several kinds. ``position`` counts from 1 per kind.
    """
    kinds = _check_kinds(kinds)
    user = F.col(roles.entity).cast("string")
    pairs = (
        classified.filter(F.col(KIND).isin(*kinds) & F.col(roles.entity).isNotNull())
        .select(F.col(KIND).alias("classification_type"), user.alias(roles.entity))
        .distinct()
    )
    ranked = sequence_within(pairs, ["classification_type"], [F.col(roles.entity).asc()], seq_col="position", name="error_entities")
    return ranked.select("classification_type", "position", roles.entity)


def error_entities_combined(classified: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Users with any false positive or false negative, once each, in text order, with
    ``has_fp`` and ``has_fn`` telling which kinds they have."""
    user = F.col(roles.entity).cast("string").alias(roles.entity)
    users = (
        classified.filter(F.col(KIND).isin(*ERROR_KINDS) & F.col(roles.entity).isNotNull())
        .groupBy(user)
        .agg(F.max(F.col(KIND) == "FP").alias("has_fp"), F.max(F.col(KIND) == "FN").alias("has_fn"))
    )
    ranked = global_positions(users, [F.col(roles.entity).asc()], name="error_entities_combined")
    return ranked.select("position", roles.entity, "has_fp", "has_fn")


def error_histories(
    classified: DataFrame,
    roles: Roles = DEFAULT_ROLES,
    kinds: Sequence[str] = ("FN",),
    seq_col: str = "seq",
) -> DataFrame:
    """Whole time-ordered histories, correct rows included, of every user with at least one
    row of the given kinds.

    ``seq`` numbers each user's rows from 1 by time (missing times last), then the tie
    keys. The qualifying users come from one aggregation; only their rows are then
    numbered, and no user's rows are ever gathered in one task.
    """
    kinds = _check_kinds(kinds)
    rows = classified.filter(F.col(roles.entity).isNotNull())
    users = rows.filter(F.col(KIND).isin(*kinds)).select(roles.entity)
    wanted = keep_matching(rows, users, [roles.entity]).select(*rows.columns)
    return sequence_over_time(wanted, roles.entity, roles.time, roles.history_order(orderable_columns(rows)), seq_col)


def entity_rows(df: DataFrame, roles: Roles, entity_id: str) -> DataFrame:
    """Rows of one user, looked up by the id as typed.

    The id literal is converted to the column's type (not the column to text), so the
    filter still reaches the Parquet scan; an id that cannot be converted or that no row
    has gives no rows and no error.
    """
    dtype = df.schema[roles.entity].dataType.simpleString()
    wanted = F.lit(entity_id).try_cast(dtype) if dtype != "string" else F.lit(entity_id)
    return df.filter(F.col(roles.entity) == wanted)


def entity_history(classified: DataFrame, roles: Roles, entity_id: str, seq_col: str = "seq") -> DataFrame:
    """All rows of one user (see ``entity_rows``), oldest first, numbered from 1."""
    rows = entity_rows(classified, roles, entity_id)
    return global_positions(rows, roles.history_order(orderable_columns(rows)), pos_col=seq_col, name="entity_history")


def history_extents(df: DataFrame, roles: Roles = DEFAULT_ROLES, with_counts: bool = False) -> DataFrame:
    """Per user: earliest and latest time, lowest and highest amount (NULLs ignored).

    with_counts adds n_rows and the user's fp and fn counts (needs a classified frame).
    """
    aggs = []
    if with_counts:
        aggs += [
            F.count(F.lit(1)).cast("long").alias("n_rows"),
            count_kind(F.col(KIND), "FP").alias("fp"),
            count_kind(F.col(KIND), "FN").alias("fn"),
        ]
    aggs += [
        F.min(roles.time).alias("first_ts"),
        F.max(roles.time).alias("last_ts"),
        F.min(roles.amount).alias("min_price"),
        F.max(roles.amount).alias("max_price"),
    ]
    return df.filter(F.col(roles.entity).isNotNull()).groupBy(roles.entity).agg(*aggs)


def error_user_extents(classified: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Chart frame and error counts of every user with a false positive or negative."""
    extents = history_extents(classified, roles, with_counts=True)
    return extents.filter((F.col("fp") + F.col("fn")) > 0)


def history_segments(df: DataFrame, roles: Roles = DEFAULT_ROLES, qualify_kinds: Sequence[str] | None = None) -> DataFrame:
    """Line segments of each user's history chart.

    A user's timed rows, numbered 1..n by time and tie keys, pair row i with row i+1 as
    segment ``seq = i``. The segment is Normal when row i's label is 0 and Fraud when 1;
    other labels drop it but keep the other numbers. With qualify_kinds (on a classified
    frame) only users having a row of those kinds, timed or not, are kept.
    """
    rows = df.filter(F.col(roles.entity).isNotNull())
    if qualify_kinds is not None:
        kinds = _check_kinds(qualify_kinds)
        users = rows.filter(F.col(KIND).isin(*kinds)).select(roles.entity)
        rows = keep_matching(rows, users, [roles.entity]).select(*rows.columns)
    # Only timed rows are numbered, and only the columns a segment shows are carried;
    # rows tying on time and order keys are ordered by amount, then label.
    keep = list(dict.fromkeys([roles.entity, roles.time, *roles.order_keys, roles.amount, roles.label]))
    rows = rows.filter(F.col(roles.time).isNotNull()).select(*keep)
    order = roles.history_order([roles.amount, roles.label])
    numbered = sequence_over_time(rows, roles.entity, roles.time, order, next_cols=[roles.time, roles.amount])
    start, end = F.col(roles.time), F.col(f"next_{roles.time}")
    label = F.col(roles.label)
    segments = numbered.filter(start.isNotNull() & end.isNotNull() & label.isin(0, 1))
    return segments.select(
        F.col(roles.entity),
        F.col("seq"),
        start.cast("timestamp_ntz").alias("start_ts"),
        end.cast("timestamp_ntz").alias("end_ts"),
        days_since_epoch(start).alias("start_day"),
        days_since_epoch(end).alias("end_day"),
        F.col(roles.amount).cast("double").alias("start_price"),
        F.col(f"next_{roles.amount}").cast("double").alias("end_price"),
        F.when(label == 0, F.lit("Normal")).otherwise(F.lit("Fraud")).alias("segment_class"),
    )


def shop_error_extents(classified: DataFrame, shop: str, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Per shop and user with an error there: error counts and the time span of the errors,
    beside the shop's numbers of such users and of users with a missed fraud.

    Rows are combined to (shop, user) first; the shops' totals come from those and are
    joined back, so that a large shop's users are never gathered in one task.
    """
    errors = classified.filter(F.col(KIND).isin(*ERROR_KINDS) & F.col(roles.entity).isNotNull())
    users = errors.groupBy(shop, roles.entity).agg(
        count_kind(F.col(KIND), "FP").alias("fp"),
        count_kind(F.col(KIND), "FN").alias("fn"),
        F.min(roles.time).alias("first_error_ts"),
        F.max(roles.time).alias("last_error_ts"),
    )
    totals = users.groupBy(F.col(shop).alias("_sa_shop")).agg(
        F.count(F.lit(1)).alias("shop_error_users"), F.count_if(F.col("fn") > 0).alias("shop_missed_users")
    )
    return users.join(totals, F.col(shop).eqNullSafe(F.col("_sa_shop"))).drop("_sa_shop")


def top_error_users(classified: DataFrame, roles: Roles = DEFAULT_ROLES, n: int = 20) -> DataFrame:
    """The n users with the most false positives plus false negatives, ties by id text.

    Spark keeps only the top n of each partition before merging, so the limit never
    gathers more than n rows per task.
    """
    per_user = (
        classified.filter(F.col(roles.entity).isNotNull())
        .groupBy(F.col(roles.entity).cast("string").alias(roles.entity))
        .agg(count_kind(F.col(KIND), "FP").alias("fp"), count_kind(F.col(KIND), "FN").alias("fn"))
        .withColumn("n_errors", F.col("fp") + F.col("fn"))
        .filter(F.col("n_errors") > 0)
    )
    top = per_user.orderBy(F.col("n_errors").desc(), F.col(roles.entity).asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("n_errors").desc(), F.col(roles.entity).asc())).cast("long")
    return top.select(rank.alias("rank"), roles.entity, "n_errors", "fp", "fn")
