"""Outcome counts at many thresholds in one pass over the data.

Each scorable row (label 0 or 1, comparable score) gets a bin: how many of the sorted
thresholds its score reaches. A row is predicted positive at the k-th threshold exactly
when its bin is at least k, so aggregating rows by (bin, label) -- at most
2 x (thresholds + 1) groups, combined map-side -- gives every threshold's counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from score_audit.functions.buckets import sorted_thresholds, threshold_at, threshold_bin
from score_audit.functions.outcomes import scorable
from score_audit.functions.ratios import with_recall_precision
from score_audit.operators.joins import MAX_BROADCAST_KEYS
from score_audit.operators.metrics import report_rows
from score_audit.operators.ordering import sequence_over_time
from score_audit.operators.outcomes import KIND, classify_outcomes
from score_audit.roles import Roles, orderable_columns
from score_audit.sources.storage import materialize

BIN = "_sa_bin"
_K = "_sa_k"


def _thresholds(thresholds: Sequence[float]) -> list[float]:
    ts = sorted_thresholds(thresholds)
    if not ts:
        raise ValueError("at least one threshold is needed")
    return ts


def _grid(spark, ts: list[float]) -> DataFrame:
    return spark.range(1, len(ts) + 1).select(F.col("id").cast("int").alias(_K), threshold_at(F.col("id"), ts).alias("threshold"))


def bin_counts(df: DataFrame, roles: Roles, thresholds: Sequence[float]) -> DataFrame:
    """Positives and negatives per threshold bin (at most thresholds + 1 rows)."""
    ts = _thresholds(thresholds)
    label, score = F.col(roles.label), F.col(roles.score)
    return (
        df.filter(scorable(label, score))
        .select(threshold_bin(score, ts).alias(BIN), label.alias("_sa_label"))
        .groupBy(BIN)
        .agg(F.count_if(F.col("_sa_label") == 1).alias("pos"), F.count_if(F.col("_sa_label") == 0).alias("neg"))
    )


def counts_from_bins(bins: DataFrame, ts: list[float], by: Sequence[str] = ()) -> DataFrame:
    """tp, fp, tn and fn at every threshold: running totals over the bins of each group.

    At most one row per group and bin is accumulated, so the work follows the result.
    """
    groups = bins.select(*by).distinct() if by else bins.sparkSession.range(1)
    grid = groups.select(*by, F.explode(F.sequence(F.lit(0), F.lit(len(ts)))).alias(_K))
    counted = bins.select(*[F.col(c).alias(f"_sa_by_{i}") for i, c in enumerate(by)], BIN, "pos", "neg")
    same = [F.col(_K) == F.col(BIN), *[F.col(c).eqNullSafe(F.col(f"_sa_by_{i}")) for i, c in enumerate(by)]]
    every = grid.join(counted, same, "left")
    group = Window.partitionBy(*by)
    below = group.orderBy(_K).rowsBetween(Window.unboundedPreceding, -1)
    total = lambda c, w: F.coalesce(F.sum(c).over(w), F.lit(0)).cast("long")
    sums = every.select(*by, _K, total("neg", below).alias("tn"), total("pos", below).alias("fn"), total("pos", group).alias("_sa_p"), total("neg", group).alias("_sa_n"))
    return sums.filter(F.col(_K) > 0).select(
        *by, threshold_at(F.col(_K), ts).alias("threshold"), (F.col("_sa_p") - F.col("fn")).alias("tp"), (F.col("_sa_n") - F.col("tn")).alias("fp"), "tn", "fn"
    )


def sweep_from_bins(bins: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Turn per-bin positives and negatives into tp, fp, tn, fn, recall and precision per
    threshold. Every threshold appears, with zeros when there are no rows."""
    return with_recall_precision(counts_from_bins(bins, _thresholds(thresholds)))


def threshold_sweep(df: DataFrame, roles: Roles, thresholds: Sequence[float]) -> DataFrame:
    """tp, fp, tn, fn, recall and precision at every threshold, from one scan."""
    return sweep_from_bins(bin_counts(df, roles, thresholds), thresholds)


def threshold_sweep_by(df: DataFrame, roles: Roles, thresholds: Sequence[float], by: Sequence[str]) -> DataFrame:
    """The sweep separately for each group of ``by`` (every group with a scorable row gets
    every threshold), still from one scan and one aggregation by (group, bin)."""
    ts = _thresholds(thresholds)
    label, score = F.col(roles.label), F.col(roles.score)
    bins = (
        df.filter(scorable(label, score))
        .groupBy(*by, threshold_bin(score, ts).alias(BIN))
        .agg(F.count_if(label == 1).alias("pos"), F.count_if(label == 0).alias("neg"))
    )
    return with_recall_precision(counts_from_bins(bins, ts, by))


def sweep_report(df: DataFrame, roles: Roles, thresholds: Sequence[float]) -> DataFrame:
    """The six-row confusion report at every threshold."""
    return report_rows(threshold_sweep(df, roles, thresholds), keys=["threshold"])


def _user_extremes(df: DataFrame, roles: Roles) -> DataFrame:
    label, score = F.col(roles.label), F.col(roles.score)
    return (
        df.filter(scorable(label, score) & F.col(roles.entity).isNotNull())
        .groupBy(F.col(roles.entity).cast("string").alias(roles.entity))
        .agg(
            F.max(F.when(label == 0, score)).alias("_sa_max_neg"),
            F.min(F.when(label == 1, score)).alias("_sa_min_pos"),
        )
    )


def error_entities_sweep(df: DataFrame, roles: Roles, thresholds: Sequence[float]) -> DataFrame:
    """(threshold, kind, user) for every user with a false positive or negative at each threshold.

    A user is FP at t when its highest label-0 score reaches t, and FN when its lowest
    label-1 score is below t. So one aggregation per user gives its range of thresholds,
    and each output row is produced once by expanding that range -- the input is never
    multiplied by the grid.
    """
    ts = _thresholds(thresholds)
    g = len(ts)
    stats = _user_extremes(df, roles)
    fp_bin = threshold_bin(F.col("_sa_max_neg"), ts)
    fn_bin = threshold_bin(F.col("_sa_min_pos"), ts)
    none = F.array().cast("array<int>")
    fp_ks = F.when(F.col("_sa_max_neg").isNotNull() & (fp_bin >= 1), F.sequence(F.lit(1), fp_bin)).otherwise(none)
    fn_ks = F.when(F.col("_sa_min_pos").isNotNull() & (fn_bin < g), F.sequence(fn_bin + 1, F.lit(g))).otherwise(none)
    fp = stats.select(roles.entity, F.lit("FP").alias("classification_type"), F.explode(fp_ks).alias(_K))
    fn = stats.select(roles.entity, F.lit("FN").alias("classification_type"), F.explode(fn_ks).alias(_K))
    return fp.unionByName(fn).select(threshold_at(F.col(_K), ts).alias("threshold"), "classification_type", roles.entity)


def approx_error_user_counts(df: DataFrame, roles: Roles, thresholds: Sequence[float], lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct users with a false positive and with a false negative at each threshold.

    Users are never grouped: every partition builds a HyperLogLog sketch of user ids per
    (bin, label), and the sketches of the bins that count at a threshold are merged. With
    lg_config_k = 14 the relative standard error is under 1%; small counts are exact.
    """
    ts = _thresholds(thresholds)
    g = len(ts)
    label, score = F.col(roles.label), F.col(roles.score)
    # Sketches leave out empty strings, so every id gets a character in front.
    sketches = (
        df.filter(scorable(label, score) & F.col(roles.entity).isNotNull())
        .select(threshold_bin(score, ts).alias(BIN), label.alias("_sa_label"), F.concat(F.lit("u"), F.col(roles.entity).cast("string")).alias("_sa_user"))
        .groupBy(BIN, "_sa_label")
        .agg(F.hll_sketch_agg("_sa_user", lg_config_k).alias("_sa_sketch"))
    )
    # Label-0 rows are false positives at thresholds 1..bin, label-1 rows false negatives at
    # thresholds bin+1..g, so sketches are merged from the highest bin down, or the lowest up.
    every = df.sparkSession.range(g + 1).select(F.col("id").cast("int").alias(_K))

    def merged(label: int, k: Column, order: Column, name: str) -> DataFrame:
        own = sketches.filter(F.col("_sa_label") == label).select(BIN, "_sa_sketch")
        so_far = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        union = F.hll_union_agg("_sa_sketch").over(so_far)
        return every.join(own, F.col(_K) == F.col(BIN), "left").select(k.alias(_K), _estimate(union).alias(name))

    fp = merged(0, F.col(_K), F.col(_K).desc(), "fp_users")
    fn = merged(1, F.col(_K) + 1, F.col(_K).asc(), "fn_users")
    return _grid(df.sparkSession, ts).join(fp, _K).join(fn, _K).select("threshold", "fp_users", "fn_users")


def _estimate(sketch: Column) -> Column:
    return F.coalesce(F.hll_sketch_estimate(sketch).cast("double"), F.lit(0.0))


def error_histories_at_thresholds(df: DataFrame, roles: Roles, thresholds: Sequence[float]) -> DataFrame:
    """At every threshold, the whole numbered history of each user with a false negative there.

    A user missed at one threshold is missed at every higher one, and the order of a history
    does not depend on the threshold. So each user gets the first threshold that misses it,
    histories are numbered once, and rows are repeated only for the thresholds they belong to.
    """
    ts = _thresholds(thresholds)
    missed = _user_extremes(df, roles).filter(F.col("_sa_min_pos") < ts[-1])
    first = materialize(missed.select(F.col(roles.entity).alias("_sa_user"), (threshold_bin(F.col("_sa_min_pos"), ts) + 1).alias("_sa_from")), "first_misses")
    if first.count() <= MAX_BROADCAST_KEYS:
        first = F.broadcast(first)
    rows = df.join(first, F.col(roles.entity).cast("string") == F.col("_sa_user")).drop("_sa_user")
    numbered = sequence_over_time(rows, roles.entity, roles.time, roles.history_order(orderable_columns(df)))
    repeated = numbered.withColumn(_K, F.explode(F.sequence(F.col("_sa_from"), F.lit(len(ts))))).withColumn("threshold", threshold_at(F.col(_K), ts))
    classified = classify_outcomes(repeated, roles, F.col("threshold"))
    return classified.select("threshold", *df.columns, "predicted_label", KIND, "seq")
