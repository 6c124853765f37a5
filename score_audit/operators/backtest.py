"""Whether a threshold chosen on the past would have held in the month that followed."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from score_audit.functions.buckets import threshold_bin
from score_audit.functions.outcomes import scorable
from score_audit.functions.ratios import ratio_or_zero, with_recall_precision
from score_audit.operators.ordering import sequence_within
from score_audit.roles import DEFAULT_ROLES, Roles
from score_audit.sources.storage import materialize


def threshold_backtest(df: DataFrame, roles: Roles = DEFAULT_ROLES, target_recall: float = 0.9) -> DataFrame:
    """One row per month with an earlier fraud: the highest threshold that catches the target
    share of all earlier frauds, its recall and precision on earlier rows, and the month's own.

    Only the distinct scores of frauds are put in order, spread over tasks by score. The chosen
    thresholds, one per month, then count all rows in a second scan. Rows without a time, a
    0/1 label or a score are left out; a late row belongs to the month of its payment.
    """
    share = Fraction(target_recall).limit_denominator(1_000_000)
    label, score, time = F.col(roles.label), F.col(roles.score), F.col(roles.time)
    rows = df.filter(scorable(label, score) & time.isNotNull()).select(F.date_format(time, "yyyy-MM").alias("month"), label.alias("label"), score.alias("score"))

    # What is known at the end of each month that has frauds.
    frauds = materialize(rows.filter("label = 1").groupBy("month", "score").agg(F.count(F.lit(1)).alias("n")), "fraud_scores")
    ends = F.broadcast(frauds.select(F.col("month").alias("until")).distinct())
    known = frauds.join(ends, F.col("month") <= F.col("until")).groupBy("until", "score").agg(F.sum("n").alias("n"))
    ranked = sequence_within(known, ["until"], [F.desc("score")], running={"caught": F.col("n")}, group_totals={"frauds": F.col("n")}, name="fraud_scores")
    enough = F.col("caught") * share.denominator >= F.col("frauds") * share.numerator
    chosen = materialize(ranked.filter(enough).groupBy("until").agg(F.max("score").alias("threshold")), "chosen_thresholds")
    thresholds = [row.threshold for row in chosen.collect()]

    bins = rows.groupBy("month", threshold_bin(F.col("score"), thresholds).alias("bin"))
    counts = materialize(bins.agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")), "month_bins")
    # From here on there are a few rows per month.
    months = counts.select("month").distinct().join(F.broadcast(chosen), F.col("until") < F.col("month"))
    months = months.groupBy("month").agg(F.max_by("threshold", "until").alias("threshold"))
    seen = months.join(F.broadcast(counts.withColumnRenamed("month", "of")), F.col("of") <= F.col("month"))
    own, reached = F.col("of") == F.col("month"), F.col("bin") >= threshold_bin(F.col("threshold"), thresholds)
    count = lambda n, when: F.coalesce(F.sum(F.when(when, F.col(n))), F.lit(0)).cast("long")
    judged = seen.groupBy("month", "threshold").agg(
        count("pos", ~own & reached).alias("past_tp"), count("neg", ~own & reached).alias("past_fp"), count("pos", ~own).alias("past_frauds"),
        count("pos", own & reached).alias("tp"), count("neg", own & reached).alias("fp"), count("neg", own & ~reached).alias("tn"), count("pos", own & ~reached).alias("fn"),
    )
    past_tp = F.col("past_tp")
    return with_recall_precision(judged).select(
        "month", "threshold", ratio_or_zero(past_tp, F.col("past_frauds")).alias("past_recall"), ratio_or_zero(past_tp, past_tp + F.col("past_fp")).alias("past_precision"),
        "tp", "fp", "tn", "fn", "recall", "precision",
    )
