"""Every job by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from score_audit.plans import batch
from score_audit.streaming import jobs

Job = Callable[[SparkSession, str], DataFrame]

BATCH_JOBS: dict[str, Job] = {
    "bind_scored_table": batch.bind_scored_table_job,
    "predict_label": batch.predict_label_job,
    "classify_outcomes": batch.classify_outcomes_job,
    "reclassify_at_new_threshold": batch.reclassify_at_new_threshold,
    "misclassified_rows": batch.misclassified_rows_job,
    "rows_by_outcome": batch.rows_by_outcome_job,
    "highlight_errors": batch.highlight_errors_job,
    "outcome_counts": batch.outcome_counts,
    "precision_recall": batch.precision_recall,
    "confusion_report": batch.confusion_report,
    "startup_confusion_report": batch.startup_confusion_report,
    "per_user_outcome_counts": batch.per_user_outcome_counts,
    "per_shop_outcome_counts": batch.per_shop_outcome_counts,
    "shop_error_extents": batch.shop_error_extents,
    "daily_outcome_counts": batch.daily_outcome_counts,
    "pay_method_outcome_counts": batch.pay_method_outcome_counts,
    "validation_report": batch.validation_report,
    "threshold_sweep": batch.threshold_sweep,
    "fine_grid_threshold_sweep": batch.fine_grid_threshold_sweep,
    "threshold_sweep_per_source": batch.threshold_sweep_per_source,
    "threshold_grid_walk": batch.threshold_grid_walk,
    "error_entities_sweep": batch.error_entities_sweep,
    "error_histories_at_thresholds": batch.error_histories_at_thresholds,
    "approx_error_user_counts": batch.approx_error_user_counts,
    "error_entities": batch.error_entities,
    "error_entities_combined": batch.error_entities_combined,
    "top_error_users": batch.top_error_users,
    "error_histories": batch.error_histories,
    "error_histories_both_kinds": batch.error_histories_both_kinds,
    "entity_history": batch.entity_history,
    "history_extents": batch.history_extents,
    "error_user_extents": batch.error_user_extents,
    "history_segments": batch.history_segments,
    "error_user_segments": batch.error_user_segments,
    "pr_curve": batch.pr_curve,
    "pr_curve_two_decimals": batch.pr_curve_two_decimals,
    "pr_curve_ranked": batch.pr_curve_ranked,
    "pr_curve_report": batch.pr_curve_report,
    "pr_curve_per_source": batch.pr_curve_per_source,
    "pr_auc_by_month": batch.pr_auc_by_month,
    "approx_pr_curve": batch.approx_pr_curve,
    "threshold_for_target_recall": batch.threshold_for_target_recall,
    "lookup_resolution": batch.lookup_resolution,
    "lookup_history_review": batch.lookup_history_review,
    "lookup_history_extents": batch.lookup_history_extents,
    "lookup_history_segments": batch.lookup_history_segments,
    "lookup_history_csv_export": batch.lookup_history_csv_export,
    "export_csv": batch.export_csv,
    "error_histories_csv_export": batch.error_histories_csv_export,
    "payments_dedupe": batch.payments_dedupe,
    "load_scored_payments": batch.load_scored_payments,
    "union_cohorts": batch.union_cohorts,
    "combined_cohort_report": batch.combined_cohort_report,
    "fraud_episodes": batch.fraud_episodes,
    "error_context": batch.error_context,
    "recalibrated_payments": batch.recalibrated_payments,
    "shops_before_fraud": batch.shops_before_fraud,
    "recall_precision_margins": batch.recall_precision_margins,
    "score_drift_by_month": batch.score_drift_by_month,
    "threshold_backtest": batch.threshold_backtest,
    "error_slices": batch.error_slices,
    "review_dataset_build": batch.review_dataset_build,
    "generate_transactions": batch.generate_transactions,
    "shuffle_rows": batch.shuffle_rows,
    "demo_scenario_build": batch.demo_scenario_build,
}

JOBS: dict[str, Job] = dict(BATCH_JOBS)

STREAM_JOBS: dict[str, Job] = {
    "incremental_classify_append": jobs.incremental_classify_append,
    "stream_outcome_counts": jobs.stream_outcome_counts,
    "stream_threshold_sweep": jobs.stream_threshold_sweep,
    "stream_pr_curve": jobs.stream_pr_curve,
    "stream_daily_outcome_counts": jobs.stream_daily_outcome_counts,
    "stream_user_extents": jobs.stream_user_extents,
    "stream_error_entities": jobs.stream_error_entities,
    "stream_dedupe_payments": jobs.stream_dedupe_payments,
    "stream_error_histories": jobs.stream_error_histories,
    "stream_alarm_cases": jobs.stream_alarm_cases,
    "stream_lookup_review": jobs.stream_lookup_review,
}

JOBS.update(STREAM_JOBS)
