"""Precision-recall curves.

The tie-aware curve gives one point per rounded-score bucket: rows are first aggregated
to buckets (at most 10^d + 1 for scores in [0, 1], plus one NULL bucket), and only those
few rows are accumulated in score order. The ranked curve gives a point per row, using a
global ordering that never gathers the rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from score_audit.functions.buckets import score_bucket
from score_audit.functions.outcomes import scorable, valid_label
from score_audit.functions.ratios import ratio_or_null
from score_audit.operators.ordering import global_positions
from score_audit.roles import DEFAULT_ROLES, Roles
from score_audit.sources.storage import materialize

# A bucket curve larger than this is joined back to rows by a shuffle instead of a broadcast.
MAX_BROADCAST_BUCKETS = 200_000


def bucket_counts(df: DataFrame, roles: Roles = DEFAULT_ROLES, decimal_places: int = 3, by: Sequence[str] = ()) -> DataFrame:
    """Rows, positives and negatives per score bucket (and per group of ``by``).

    Rows whose label is not 0 or 1 are left out; NULL and NaN scores form the NULL bucket.
    """
    label = F.col(roles.label)
    return (
        df.filter(valid_label(label))
        .groupBy(*by, score_bucket(F.col(roles.score), decimal_places).alias("score_bucket"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("n"),
            F.count_if(label == 1).cast("long").alias("_sa_pos"),
            F.count_if(label == 0).cast("long").alias("_sa_neg"),
        )
    )


def pr_curve(df: DataFrame, roles: Roles = DEFAULT_ROLES, decimal_places: int = 3, by: Sequence[str] = ()) -> DataFrame:
    """One point per score bucket, accumulated from the highest bucket down (NULL last).

    tp_cum and fp_cum count label-1 and label-0 rows in this bucket or higher; recall is
    tp_cum over all label-1 rows (NULL when there are none) and precision is
    tp_cum / (tp_cum + fp_cum). Tied rows share their bucket's point; no anchor is added.
    """
    return curve_from_buckets(bucket_counts(df, roles, decimal_places, by), by)


def curve_from_buckets(buckets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The tie-aware curve from per-bucket ``n``, positives and negatives."""
    down = Window.partitionBy(*by).orderBy(F.col("score_bucket").desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total = Window.partitionBy(*by)
    tp_cum = F.sum("_sa_pos").over(down).cast("long")
    fp_cum = F.sum("_sa_neg").over(down).cast("long")
    positives = F.sum("_sa_pos").over(total)
    curve = buckets.select(*by, "score_bucket", "n", tp_cum.alias("tp_cum"), fp_cum.alias("fp_cum"), positives.alias("_sa_p"))
    return curve.select(
        *by,
        "score_bucket",
        "n",
        "tp_cum",
        "fp_cum",
        ratio_or_null(F.col("tp_cum"), F.col("_sa_p")).alias("recall"),
        ratio_or_null(F.col("tp_cum"), F.col("tp_cum") + F.col("fp_cum")).alias("precision"),
    )


def pr_auc_by_month(df: DataFrame, roles: Roles = DEFAULT_ROLES, decimal_places: int = 3) -> DataFrame:
    """Area under the tie-aware curve for all rows (period ``all``) and for each month.

    The area adds each bucket's precision times its gain in recall, without interpolation;
    it is NULL without positives. Rows are combined to (month, bucket) in one scan, and both
    kinds of period are summed from those. Rows without a time count only in ``all``.
    """
    months = bucket_counts(df.withColumn("_sa_month", F.date_format(roles.time, "yyyy-MM")), roles, decimal_places, ["_sa_month"])
    periods = F.filter(F.array(F.lit("all"), F.col("_sa_month")), lambda p: p.isNotNull())
    buckets = months.withColumn("period", F.explode(periods)).groupBy("period", "score_bucket").agg(
        F.sum("n").alias("n"), F.sum("_sa_pos").alias("_sa_pos"), F.sum("_sa_neg").alias("_sa_neg")
    )
    down = Window.partitionBy("period").orderBy(F.col("score_bucket").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    precision = F.sum("_sa_pos").over(down) / F.sum("n").over(down)
    areas = buckets.withColumn("_sa_area", precision * F.col("_sa_pos")).groupBy("period").agg(
        F.sum("n").alias("n"), F.sum("_sa_pos").alias("n_fraud"), F.sum("_sa_area").alias("_sa_area")
    )
    known = df.sparkSession.range(1).select(F.lit("all").alias("period"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("n_fraud"), F.lit(0.0).alias("_sa_area"))
    summed = areas.unionByName(known).groupBy("period").agg(F.sum("n").alias("n"), F.sum("n_fraud").alias("n_fraud"), F.sum("_sa_area").alias("_sa_area"))
    return summed.select("period", "n", "n_fraud", ratio_or_null(F.col("_sa_area"), F.col("n_fraud")).alias("pr_auc"))


def pr_curve_points(
    df: DataFrame, roles: Roles = DEFAULT_ROLES, decimal_places: int = 3, row_id: str = "txn_id"
) -> DataFrame:
    """The tie-aware point of every counted row: its bucket's tp_cum, fp_cum, recall, precision.

    The bucket curve is written once and counted; it is broadcast to the rows when its
    size is within MAX_BROADCAST_BUCKETS, and joined by a shuffle otherwise.
    """
    curve = materialize(pr_curve(df, roles, decimal_places), "pr_curve")
    if curve.count() <= MAX_BROADCAST_BUCKETS:
        curve = F.broadcast(curve)
    rows = df.filter(valid_label(F.col(roles.label))).select(
        F.col(row_id), score_bucket(F.col(roles.score), decimal_places).alias("bucket")
    )
    joined = rows.join(curve, rows["bucket"].eqNullSafe(curve["score_bucket"]), "inner")
    return joined.select(row_id, "bucket", "tp_cum", "fp_cum", "recall", "precision")


def pr_curve_ranked(
    df: DataFrame, roles: Roles = DEFAULT_ROLES, decimal_places: int = 3, row_id: str = "txn_id"
) -> DataFrame:
    """Positional curve: rows ranked 1..N by bucket (high first, NULL last), then the
    order keys; at rank k, precision is positives in the top k over k and recall is
    positives in the top k over all positives (NULL when there are none).

    The last rank of each bucket meets the tie-aware curve's point for that bucket.
    """
    label = F.col(roles.label)
    id_cols = [row_id, *[k for k in roles.order_keys if k != row_id]]
    ties = [F.col(k).asc_nulls_last() for k in id_cols]
    rows = df.filter(valid_label(label)).select(
        *id_cols,
        score_bucket(F.col(roles.score), decimal_places).alias("bucket"),
        F.col(roles.score).alias("_sa_score"),
        label.cast("long").alias("_sa_label"),
    )
    # Rows tying on bucket and ids (redeliveries that differ) are ordered by score, then label.
    ranked = global_positions(
        rows,
        [F.col("bucket").desc_nulls_last(), *ties, F.col("_sa_score").asc_nulls_last(), F.col("_sa_label").asc()],
        pos_col="rank",
        running={"tp_cum": F.col("_sa_label")},
        group_totals={"_sa_p": F.col("_sa_label")},
        name="pr_curve_ranked",
    )
    return ranked.select(
        "rank",
        row_id,
        "bucket",
        F.col("tp_cum").cast("long").alias("tp_cum"),
        ratio_or_null(F.col("tp_cum"), F.col("_sa_p")).alias("recall"),
        ratio_or_null(F.col("tp_cum"), F.col("rank")).alias("precision"),
    )


def _score_counts(df: DataFrame, roles: Roles) -> DataFrame:
    """Scorable rows aggregated to distinct scores, ordered from the lowest up, with the
    number of rows (and positives) scoring at or above each one.

    Only distinct scores are ordered, after a map-side combined aggregation, so the
    ordering works on far fewer rows than the table has.
    """
    label, score = F.col(roles.label), F.col(roles.score)
    counts = (
        df.filter(scorable(label, score))
        .groupBy(score.cast("double").alias("s"))
        .agg(F.count(F.lit(1)).cast("long").alias("n"), F.count_if(label == 1).cast("long").alias("pos"))
    )
    ordered = global_positions(
        counts,
        [F.col("s").asc()],
        pos_col="_sa_rank",
        running={"_sa_le": F.col("n"), "_sa_pos_le": F.col("pos")},
        group_totals={"n_all": F.col("n"), "p_all": F.col("pos")},
        next_cols=["s"],
        name="score_counts",
    )
    # Rows at or above s = all rows minus those strictly below it.
    return ordered.select(
        "s",
        "n",
        "pos",
        "n_all",
        "p_all",
        (F.col("n_all") - F.col("_sa_le") + F.col("n")).alias("count_ge"),
        (F.col("p_all") - F.col("_sa_pos_le") + F.col("pos")).alias("tp_ge"),
        F.col("next_s").alias("higher_s"),
    )


def approx_pr_curve(df: DataFrame, roles: Roles = DEFAULT_ROLES, points: int = 1000) -> DataFrame:
    """The curve on unrounded scores at ``points`` score quantiles, exact at each threshold.

    For quantile k the target is k / points of the scorable rows at or above the
    threshold. Each distinct score s covers the targets between the count at the next
    higher score and its own count; of s and that higher score the one whose share is
    closer to the target is chosen, so heavy ties cannot push the share further off than
    any threshold would. Counts at the chosen score are exact.
    """
    counts = _score_counts(df, roles)
    n, p = F.col("n_all"), F.col("p_all")
    above_count = F.col("count_ge")
    below_count = F.col("count_ge") - F.col("n")
    k_lo = F.call_function("div", below_count * F.lit(points), n) + 1
    k_hi = F.call_function("div", above_count * F.lit(points), n)
    covered = counts.select(
        "*", F.explode(F.when(k_hi >= k_lo, F.sequence(k_lo, k_hi)).otherwise(F.array().cast("array<long>"))).alias("k")
    )
    above_gap = above_count * F.lit(points) - F.col("k") * n
    below_gap = F.col("k") * n - below_count * F.lit(points)
    use_below = F.col("higher_s").isNotNull() & (below_gap < above_gap)
    threshold = F.when(use_below, F.col("higher_s")).otherwise(F.col("s"))
    count_ge = F.when(use_below, below_count).otherwise(above_count)
    tp = F.when(use_below, F.col("tp_ge") - F.col("pos")).otherwise(F.col("tp_ge"))
    chosen = covered.select(
        F.col("k").cast("long").alias("k"), threshold.alias("threshold"), tp.cast("long").alias("tp"), count_ge.alias("_n"), p
    )
    return chosen.select(
        "k",
        "threshold",
        "tp",
        (F.col("_n") - F.col("tp")).cast("long").alias("fp"),
        ratio_or_null(F.col("tp"), F.col("p_all")).alias("recall"),
        ratio_or_null(F.col("tp"), F.col("_n")).alias("precision"),
    )


def threshold_for_target_recall(df: DataFrame, roles: Roles = DEFAULT_ROLES, target_recall: float = 0.9) -> DataFrame:
    """The highest score threshold whose recall still reaches the target, with its counts.

    Candidates are the distinct scores of scorable rows. With the positives at or above
    every distinct score known, the answer is the highest score catching at least
    ceil(target x positives) of them; no row when there are no positives.
    """
    share = Fraction(target_recall).limit_denominator(1_000_000)
    counts = _score_counts(df, roles)
    needed = F.call_function("div", F.col("p_all") * F.lit(share.numerator) + F.lit(share.denominator - 1), F.lit(share.denominator))
    best = (
        counts.filter((F.col("p_all") > 0) & (F.col("tp_ge") >= needed))
        .agg(F.max_by(F.struct("s", "tp_ge", "count_ge", "p_all"), F.col("s")).alias("b"))
        .filter(F.col("b").isNotNull())
    )
    tp, n_ge, p = F.col("b.tp_ge"), F.col("b.count_ge"), F.col("b.p_all")
    return best.select(
        F.col("b.s").alias("threshold"),
        tp.cast("long").alias("tp"),
        (n_ge - tp).cast("long").alias("fp"),
        (p - tp).cast("long").alias("fn"),
        ratio_or_null(tp, p).alias("recall"),
        ratio_or_null(tp, n_ge).alias("precision"),
    )
