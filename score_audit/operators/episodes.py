"""Runs of a user's payments: fraud episodes and how soon the model caught each, and the cases
that alarms make up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from score_audit.functions.outcomes import count_kind
from score_audit.operators.outcomes import KIND
from score_audit.roles import DEFAULT_ROLES, Roles

GAP_HOURS = 96


def _check_gap(gap_hours: int) -> None:
    if gap_hours < 24:
        raise ValueError(f"gap_hours must be at least 24, got {gap_hours}")


def _numbered_runs(days: DataFrame, user: str, gap_hours: int, name: str) -> DataFrame:
    """Number the runs of each user's days (``_sa_day``, ``first_ts``, ``last_ts``): a new one
    begins after a gap of more than ``gap_hours``."""
    in_order = Window.partitionBy(user).orderBy("_sa_day")
    opens = F.col("first_ts") > F.lag("last_ts").over(in_order) + F.make_dt_interval(hours=F.lit(gap_hours))
    days = days.withColumn("_sa_opens", F.coalesce(opens, F.lit(True)).cast("long"))
    return days.withColumn(name, F.sum("_sa_opens").over(in_order)).drop("_sa_opens")


def fraud_episodes(classified: DataFrame, roles: Roles = DEFAULT_ROLES, gap_hours: int = GAP_HOURS) -> DataFrame:
    """One row per episode, numbered 1, 2, ... per user by time.

    A fraud payment joins the episode of the one before it if at most ``gap_hours`` lie
    between them. With gaps of a day or more, all frauds of one calendar day share an episode.
    So payments are first combined to a row per user and day, before any shuffle, and only
    those rows are put in order; a user with very many payments has no more days than others.

    Rows without a user or a time are left out. Payments without a usable score count as
    neither caught nor missed.
    """
    _check_gap(gap_hours)
    time, day = F.col(roles.time), F.to_date(roles.time)
    frauds = classified.filter((F.col(roles.label) == 1) & F.col(roles.entity).isNotNull() & time.isNotNull())
    days = frauds.groupBy(roles.entity, day.alias("_sa_day")).agg(
        F.min(time).alias("first_ts"),
        F.max(time).alias("last_ts"),
        F.count(F.lit(1)).alias("n_payments"),
        count_kind(F.col(KIND), "TP").alias("n_caught"),
        count_kind(F.col(KIND), "FN").alias("n_missed"),
        F.min(F.when(F.col(KIND) == "TP", time)).alias("first_caught_ts"),
        F.sum(F.when(F.col(KIND) == "FN", F.col(roles.amount))).alias("missed_amount"),
    )
    days = _numbered_runs(days, roles.entity, gap_hours, "episode")
    return days.groupBy(roles.entity, "episode").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        *[F.sum(c).alias(c) for c in ("n_payments", "n_caught", "n_missed")],
        F.min("first_caught_ts").alias("first_caught_ts"),
        F.coalesce(F.sum("missed_amount"), F.lit(0.0)).cast("double").alias("missed_amount"),
    )


def alarm_cases(alarms: DataFrame, roles: Roles = DEFAULT_ROLES, payment: str = "txn_id", gap_hours: int = GAP_HOURS) -> DataFrame:
    """One row per case: a user's alarms with at most ``gap_hours`` from each to the next.

    Every row of ``alarms`` has a user and a time. Copies of a payment count once in a case. As
    with episodes, alarms of one calendar day share a case, so only a row per user and day is
    put in order; payments are counted by their id, never gathered per user.
    """
    _check_gap(gap_hours)
    user, time = roles.entity, F.col(roles.time)
    payments = alarms.groupBy(user, F.to_date(time).alias("_sa_day"), payment).agg(
        F.min(time).alias("first_ts"), F.max(time).alias("last_ts"), F.max(F.coalesce(F.col(roles.label) == 1, F.lit(False))).alias("_sa_fraud")
    )
    days = payments.groupBy(user, "_sa_day").agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    cases = _numbered_runs(days, user, gap_hours, "_sa_case").select(user, "_sa_day", "_sa_case")
    once = payments.join(cases, [user, "_sa_day"]).groupBy(user, "_sa_case", payment).agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.max("_sa_fraud").alias("_sa_fraud")
    )
    counted = once.groupBy(user, "_sa_case").agg(
        F.min("first_ts").alias("case_start"),
        F.max("last_ts").alias("case_end"),
        F.count(payment).alias("n_payments"),
        F.count_if(F.col("_sa_fraud") & F.col(payment).isNotNull()).alias("n_fraud"),
    )
    return counted.withColumn("false_alarm", F.col("n_fraud") == 0).drop("_sa_case")
