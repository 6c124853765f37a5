"""Batch jobs over a folder of tables.

Each job takes the Spark session and the folder holding the tables (``payments.parquet``
and its companions) and returns its result as a DataFrame. Jobs that also write tables
take an optional output folder; without one they write to a fresh folder under the
session's checkpoint folder.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from score_audit.functions.outcomes import ERROR_KINDS
from score_audit.functions.text import normalize_method
from score_audit.operators import backtest, calibration, cleaning, cohorts, context, curves, drift, entities, episodes, lookups, margins, metrics, shops, slices, sweeps
from score_audit.operators.outcomes import (
    classify_outcomes,
    highlight_errors,
    misclassified_rows,
    predict_label,
    rows_by_outcome,
)
from score_audit.roles import DEFAULT_ROLES, bind_scored_table, check_roles
from score_audit.sources import generator, sinks
from score_audit.sources.publication import Publication
from score_audit.sources.storage import job_folder, materialize
from score_audit.sources.tables import (
    PAYMENTS_SCHEMA,
    grid_thresholds,
    read_cohort_payments,
    read_cohort_specs,
    read_payments,
    read_threshold_grid,
    read_user_lookups,
)


ROLES = DEFAULT_ROLES
DEFAULT_THRESHOLD = 0.5
# The account that holds the largest share of payments; the flagship single-user history.
SHARED_ACCOUNT = "500017"
# Seed of the repeatable shuffle.
SHUFFLE_SEED = 7
# Cohorts of the demo scenario: a year of everyday payments and a short takeover burst.
DEMO_COHORTS = ("everyday", "takeover_burst")


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else job_folder(spark, name)


def _payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    payments = read_payments(spark, tables_dir)
    check_roles(payments, ROLES)
    return payments


def _classified(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    return classify_outcomes(_payments(spark, tables_dir), ROLES, threshold)


def _grid(spark: SparkSession, tables_dir: str, name: str) -> list[float]:
    return grid_thresholds(read_threshold_grid(spark, tables_dir), name)


def _with_source(payments: DataFrame, cohort: DataFrame) -> DataFrame:
    stacked = cohorts.union_cohorts([payments.withColumn("source", F.lit("payments")), cohort.withColumn("source", F.col("cohort"))])
    return stacked


# ---------------------------------------------------------------------------------------
# Binding, tagging and filters


def bind_scored_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments, checked against the column roles and threshold 0.5, unchanged."""
    bound, _ = bind_scored_table(read_payments(spark, tables_dir), threshold=DEFAULT_THRESHOLD)
    return bound


def predict_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment with its predicted label at 0.5."""
    return predict_label(_payments(spark, tables_dir), ROLES, DEFAULT_THRESHOLD)


def classify_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment tagged TP, FP, TN or FN at 0.5."""
    return _classified(spark, tables_dir)


def reclassify_at_new_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments tagged at 0.5 and then re-tagged at 0.7, keeping only the 0.7 columns."""
    return classify_outcomes(_classified(spark, tables_dir), ROLES, 0.7)


def misclassified_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """False positives and false negatives at 0.5, all columns."""
    return misclassified_rows(_classified(spark, tables_dir))


def rows_by_outcome_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """False negatives at 0.5, all columns."""
    return rows_by_outcome(_classified(spark, tables_dir), "FN")


def highlight_errors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every classified payment with its review colour."""
    return highlight_errors(_classified(spark, tables_dir))


# ---------------------------------------------------------------------------------------
# Confusion counts and reports


def outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments per outcome at 0.5: four rows TP, FP, TN, FN, zeros included."""
    return metrics.outcome_counts(_classified(spark, tables_dir))


def precision_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four counts with recall and precision at 0.5, as one typed row."""
    return metrics.precision_recall(_classified(spark, tables_dir))


def confusion_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six item/value rows at 0.5: four counts, then recall and precision as four-decimal text."""
    return metrics.confusion_report(_classified(spark, tables_dir))


def startup_confusion_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The review screen's start-up: the six-row report at 0.5, and the FP and FN user
    lists written as a table (``error_users``) for the pickers."""
    classified = _classified(spark, tables_dir)
    out = _out(spark, out_dir, "startup")
    entities.error_entities(classified, ROLES).write.parquet(f"{out}/error_users")
    return metrics.confusion_report(classified)


def per_user_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and outcome counts per user at 0.5 (NULL users form one group)."""
    return metrics.grouped_outcome_counts(_classified(spark, tables_dir), [ROLES.entity])


def per_shop_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome counts, recall and precision per shop at 0.5."""
    return metrics.grouped_outcome_counts(_classified(spark, tables_dir), ["shop_id"], with_ratios=True)


def shop_error_extents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with errors at each shop at 0.5 and the time span of their errors, to see
    whether misses cluster at chain shops."""
    return entities.shop_error_extents(_classified(spark, tables_dir), "shop_id", ROLES)


def daily_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and outcome counts per payment day at 0.5 (late rows count on their payment day)."""
    classified = _classified(spark, tables_dir).withColumn("day", F.to_date(F.col(ROLES.time)))
    return metrics.grouped_outcome_counts(classified, ["day"])


def pay_method_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and outcome counts per payment method, ignoring case and surrounding white space."""
    classified = _classified(spark, tables_dir).withColumn("method", normalize_method(F.col("pay_method")))
    return metrics.grouped_outcome_counts(classified, ["method"])


def validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that cannot be classified, by first reason, and the valid ones."""
    return cleaning.validation_report(_payments(spark, tables_dir), ROLES)


# ---------------------------------------------------------------------------------------
# Threshold sweeps


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, recall and precision at every threshold of the default grid, in one scan."""
    return sweeps.threshold_sweep(_payments(spark, tables_dir), ROLES, _grid(spark, tables_dir, "default"))


def fine_grid_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, recall and precision at 0.00, 0.01, ..., 1.00."""
    return sweeps.threshold_sweep(_payments(spark, tables_dir), ROLES, _grid(spark, tables_dir, "fine"))


def threshold_sweep_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default-grid sweep separately for payments and each review cohort, to see
    whether one threshold suits every cohort."""
    stacked = _with_source(_payments(spark, tables_dir), read_cohort_payments(spark, tables_dir))
    return sweeps.threshold_sweep_by(stacked, ROLES, _grid(spark, tables_dir, "default"), ["source"])


def threshold_grid_walk(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The six-row report at every default-grid threshold, plus the FP and FN user lists
    of every threshold written as a table (``error_users``)."""
    payments = _payments(spark, tables_dir)
    grid = _grid(spark, tables_dir, "default")
    out = _out(spark, out_dir, "grid_walk")
    sweeps.error_entities_sweep(payments, ROLES, grid).write.parquet(f"{out}/error_users")
    return sweeps.sweep_report(payments, ROLES, grid)


def error_entities_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with a false positive and with a false negative at every default-grid threshold."""
    return sweeps.error_entities_sweep(_payments(spark, tables_dir), ROLES, _grid(spark, tables_dir, "default"))


def error_histories_at_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole histories of the users with a false negative, at every default-grid threshold."""
    return sweeps.error_histories_at_thresholds(_payments(spark, tables_dir), ROLES, _grid(spark, tables_dir, "default"))


def approx_error_user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated numbers of users with a false positive and a false negative per grid threshold."""
    return sweeps.approx_error_user_counts(_payments(spark, tables_dir), ROLES, _grid(spark, tables_dir, "default"))


# ---------------------------------------------------------------------------------------
# Users the model got wrong


def error_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FP users and FN users at 0.5, each list in text order."""
    return entities.error_entities(_classified(spark, tables_dir), ROLES)


def error_entities_combined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with any error at 0.5, once each, in text order, with which kinds they have."""
    return entities.error_entities_combined(_classified(spark, tables_dir), ROLES)


def top_error_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 users with the most errors at 0.5."""
    return entities.top_error_users(_classified(spark, tables_dir), ROLES, 20)


def error_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole histories of users with a false negative at 0.5, numbered by time."""
    return entities.error_histories(_classified(spark, tables_dir), ROLES, ("FN",))


def error_histories_both_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole highlighted histories of users with any error at 0.6, numbered by time."""
    classified = highlight_errors(_classified(spark, tables_dir, 0.6))
    return entities.error_histories(classified, ROLES, ERROR_KINDS)


def entity_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shared account's classified payments at 0.5, oldest first."""
    return entities.entity_history(_classified(spark, tables_dir), ROLES, SHARED_ACCOUNT)


def history_extents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's first and last payment time and lowest and highest price."""
    return entities.history_extents(_payments(spark, tables_dir), ROLES)


def error_user_extents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History extents and error counts of every user with an error at 0.5."""
    return entities.error_user_extents(_classified(spark, tables_dir), ROLES).select(
        ROLES.entity, "n_rows", "fp", "fn", "first_ts", "last_ts", "min_price", "max_price"
    )


def history_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's history-chart segments, classed by the starting payment's label."""
    return entities.history_segments(_payments(spark, tables_dir), ROLES)


def error_user_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History-chart segments of users with a false negative at 0.5."""
    return entities.history_segments(_classified(spark, tables_dir), ROLES, qualify_kinds=("FN",))


# ---------------------------------------------------------------------------------------
# Precision-recall curves


def pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tie-aware curve over three-decimal score buckets."""
    return curves.pr_curve(_payments(spark, tables_dir), ROLES, 3)


def pr_curve_two_decimals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tie-aware curve over two-decimal score buckets."""
    return curves.pr_curve(_payments(spark, tables_dir), ROLES, 2)


def pr_curve_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positional curve: one point per payment, ranked by bucketed score."""
    return curves.pr_curve_ranked(_payments(spark, tables_dir), ROLES, 3)


def pr_curve_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tie-aware point of every counted payment, written as a table and read back."""
    points = curves.pr_curve_points(_payments(spark, tables_dir), ROLES, 3)
    return sinks.write_table(points, f"{_out(spark, out_dir, 'pr_curve_report')}/points")


def pr_curve_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tie-aware curve separately for payments and for each review cohort."""
    stacked = _with_source(_payments(spark, tables_dir), read_cohort_payments(spark, tables_dir))
    return curves.pr_curve(stacked, ROLES, 3, by=["source"])


def pr_auc_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the precision-recall curve overall and per payment month, to see whether
    the model gets worse over time."""
    return curves.pr_auc_by_month(_payments(spark, tables_dir), ROLES, 3)


def approx_pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curve on unrounded scores at 1,000 score quantiles, exact at each threshold."""
    return curves.approx_pr_curve(_payments(spark, tables_dir), ROLES, 1000)


def threshold_for_target_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest threshold that still catches 90% of fraud, with its counts."""
    return curves.threshold_for_target_recall(_payments(spark, tables_dir), ROLES, 0.9)


# ---------------------------------------------------------------------------------------
# Analysts' lookups


def lookup_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: known user, its payment count, and whether it qualifies."""
    return lookups.lookup_resolution(read_user_lookups(spark, tables_dir), _payments(spark, tables_dir), ROLES)


def lookup_history_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per qualifying request: the user's classified history at the request's threshold."""
    return lookups.lookup_history_review(read_user_lookups(spark, tables_dir), _payments(spark, tables_dir), ROLES)


def lookup_history_extents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per qualifying request: the user's payment count, time and price range."""
    return lookups.lookup_history_extents(read_user_lookups(spark, tables_dir), _payments(spark, tables_dir), ROLES)


def lookup_history_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per qualifying request: the user's history-chart segments."""
    return lookups.lookup_history_segments(read_user_lookups(spark, tables_dir), _payments(spark, tables_dir), ROLES)


def lookup_history_csv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each qualifying request's history written as CSV, one folder per request; returns
    the rows read back per request."""
    # Rows are made where they are written: there may be far more of them than payments.
    review = lookups.lookup_history_review(read_user_lookups(spark, tables_dir), _payments(spark, tables_dir), ROLES, by_request=True)
    path = f"{_out(spark, out_dir, 'lookup_export')}/histories"
    schema = review.schema
    if not sinks.export_csv(review, path, partition_by=["request_id"]):
        return spark.createDataFrame([], "request_id bigint, n_rows bigint")
    back = sinks.read_csv_export(spark, path, schema)
    return back.groupBy("request_id").agg(F.count(F.lit(1)).cast("long").alias("n_rows"))


# ---------------------------------------------------------------------------------------
# Exports and tables written


def export_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All payments written as CSV and read back with the declared schema."""
    payments = _payments(spark, tables_dir)
    path = f"{_out(spark, out_dir, 'export')}/payments"
    if not sinks.export_csv(payments, path):
        return sinks.empty_like(spark, PAYMENTS_SCHEMA)
    return sinks.read_csv_export(spark, path, PAYMENTS_SCHEMA)


def error_histories_csv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Histories of users with a false negative at 0.5, written as CSV and read back."""
    out = _out(spark, out_dir, "histories_export")
    # Written once, so the emptiness check and the export do not each recompute it.
    histories = sinks.write_table(entities.error_histories(_classified(spark, tables_dir), ROLES, ("FN",)), f"{out}/numbered")
    path = f"{out}/histories"
    if not sinks.export_csv(histories, path):
        return sinks.empty_like(spark, histories.schema)
    return sinks.read_csv_export(spark, path, histories.schema)


def payments_dedupe(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per txn_id, the earliest delivery, written as a table and read back."""
    deduped = cleaning.dedupe_deliveries(_payments(spark, tables_dir), "txn_id", "ingest_ts")
    return sinks.write_table(deduped, f"{_out(spark, out_dir, 'dedupe')}/payments", mode="overwrite")


def load_scored_payments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate raw payments, quarantine the rows that cannot be classified (with their
    reason) and write the classified valid rows; a rerun replaces both tables."""
    payments = _payments(spark, tables_dir)
    out = _out(spark, out_dir, "load")
    with_reason = cleaning.with_reason(payments, ROLES, "reason")
    with_reason.filter(F.col("reason") != "valid").write.mode("overwrite").parquet(f"{out}/quarantine")
    valid = with_reason.filter(F.col("reason") == "valid").drop("reason")
    return sinks.write_table(classify_outcomes(valid, ROLES, DEFAULT_THRESHOLD), f"{out}/classified", mode="overwrite")


# ---------------------------------------------------------------------------------------
# Cohorts and synthetic data


def union_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments and the review cohort stacked by column name, with typed times."""
    return cohorts.union_cohorts([_payments(spark, tables_dir), read_cohort_payments(spark, tables_dir)])


def combined_cohort_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts, recall and precision at 0.5 per source after stacking payments with the
    review cohort. The stacked table and a count of unparsed cohort times are written."""
    cohort = read_cohort_payments(spark, tables_dir)
    out = _out(spark, out_dir, "cohort_report")
    unparsed = cohorts.unparsed_times(cohort, "use_dt", by=["cohort"])
    unparsed.write.parquet(f"{out}/unparsed_times")
    stacked = sinks.write_table(_with_source(_payments(spark, tables_dir), cohort), f"{out}/stacked")
    classified = classify_outcomes(stacked, ROLES, DEFAULT_THRESHOLD)
    return metrics.grouped_outcome_counts(classified, ["source"], with_ratios=True)


def fraud_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episodes of each user's frauds, how soon each was caught and how much was missed."""
    payments = cleaning.dedupe_deliveries(_payments(spark, tables_dir), nulls_last=True)
    return episodes.fraud_episodes(classify_outcomes(payments, ROLES, DEFAULT_THRESHOLD), ROLES)


def shops_before_fraud(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shops where later fraud victims had paid before their first fraud: where data may leak."""
    return shops.shops_before_fraud(_payments(spark, tables_dir), ROLES)


def recall_precision_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall and precision at every default-grid threshold with 95% error margins."""
    return margins.recall_precision_margins(_payments(spark, tables_dir), ROLES, _grid(spark, tables_dir, "default"))


def score_drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of the scores of frauds and of normal payments per month, and how far it moved."""
    return drift.score_drift(_payments(spark, tables_dir), ROLES)


def threshold_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month under the threshold that caught 90% of all earlier fraud: did it hold?"""
    return backtest.threshold_backtest(_payments(spark, tables_dir), ROLES, 0.9)


def error_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of payments by method, shop, price, weekday and hour with unusually many errors."""
    price, time = F.nanvl(F.col(ROLES.amount), F.lit(None).cast("double")), F.col(ROLES.time)
    attributes = {
        "method": normalize_method(F.col("pay_method")),
        "shop_id": F.col("shop_id"),
        "price_band": F.floor(price / 100) * F.lit(100.0),
        "weekday": F.weekday(time) + 1,
        "hour": F.hour(time),
    }
    return slices.error_slices(_classified(spark, tables_dir), attributes)


def error_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every misclassified payment beside what the same user had paid before."""
    payments = cleaning.dedupe_deliveries(_payments(spark, tables_dir), nulls_last=True)
    return context.error_context(classify_outcomes(payments, ROLES, DEFAULT_THRESHOLD), ROLES)


def recalibrated_payments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every payment with the fraud probability that its score stands for. The calibration is
    written as a table of score and value."""
    payments = _payments(spark, tables_dir)
    path = f"{_out(spark, out_dir, 'recalibration')}/calibration"
    return calibration.recalibrate(payments, sinks.write_table(calibration.fit_calibration(payments, ROLES), path, mode="overwrite"), ROLES)


def review_dataset_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All review data in one run, published together: the quarantine with reasons, every
    classified row of payments and review cohorts, the users with false positives and
    negatives, the six-row report, and the whole histories of those users, which it returns."""
    payments = cleaning.dedupe_deliveries(_payments(spark, tables_dir), nulls_last=True)
    stacked = _with_source(payments, read_cohort_payments(spark, tables_dir).distinct())
    columns = ["source", *payments.columns]
    checked = materialize(cleaning.with_reason(stacked.select(columns), ROLES, "reason"), "checked")

    tables = Publication(spark, _out(spark, out_dir, "review_dataset"))
    tables.write("quarantine", checked.filter(F.col("reason") != "valid"))
    valid = checked.filter(F.col("reason") == "valid").drop("reason")
    classified = tables.write("classified", classify_outcomes(valid, ROLES, DEFAULT_THRESHOLD))
    tables.write("error_users", entities.error_entities(classified, ROLES))
    tables.write("confusion_report", metrics.confusion_report(classified))
    by_source = replace(ROLES, order_keys=("txn_id", "source"))
    histories = tables.write("histories", entities.error_histories(classified, by_source, ERROR_KINDS))
    tables.publish()
    return histories


def generate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Synthetic payments for every cohort spec."""
    return generator.generate_transactions(read_cohort_specs(spark, tables_dir))


def shuffle_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All payments in a random order fixed by seed 7, numbered 1..N."""
    return generator.shuffle_rows(_payments(spark, tables_dir), SHUFFLE_SEED)


def demo_scenario_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The demo: generate the everyday and takeover cohorts, stack and shuffle them, write
    the table, classify at 0.5 and report."""
    specs = read_cohort_specs(spark, tables_dir).filter(F.col("cohort_name").isin(*DEMO_COHORTS))
    stacked = generator.shuffle_rows(generator.generate_transactions(specs), SHUFFLE_SEED)
    table = sinks.write_table(stacked, f"{_out(spark, out_dir, 'demo')}/cohorts")
    return metrics.confusion_report(classify_outcomes(table, ROLES, DEFAULT_THRESHOLD))
