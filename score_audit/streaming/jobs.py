"""Streaming jobs over payments as they arrive.

Each job reads the payments table as a stream, keeps its progress and state in a
checkpoint under its output folder, runs until it has caught up with every file present
(``availableNow``), and returns its output table. Started again on the same output
folder, a job resumes from its checkpoint: rows already processed are neither lost nor
counted twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from score_audit.functions.buckets import score_bucket, threshold_bin
from score_audit.functions.outcomes import ERROR_KINDS, OUTCOMES, count_kind, scorable, valid_label
from score_audit.operators.cleaning import dedupe_deliveries
from score_audit.operators.curves import curve_from_buckets
from score_audit.operators.entities import error_histories
from score_audit.operators.episodes import alarm_cases
from score_audit.operators.joins import keep_matching
from score_audit.operators.lookups import answer_requests, answered_histories, history_blocks, parse_requests
from score_audit.operators.outcomes import KIND, classify_outcomes
from score_audit.operators.sweeps import sweep_from_bins
from score_audit.roles import DEFAULT_ROLES, check_roles
from score_audit.sources.storage import job_folder, materialize
from score_audit.sources.tables import grid_thresholds, read_payments, read_threshold_grid
from score_audit.streaming.sinks import (
    append_files,
    append_versions,
    latest_versions,
    replace_each_batch,
    run_until_caught_up,
)
from score_audit.streaming.sources import read_payment_stream, read_table_stream

ROLES = DEFAULT_ROLES
DEFAULT_THRESHOLD = 0.5
# How long after a payment's first delivery a redelivery of it is still recognised.
REDELIVERY_WINDOW = "3 days"

_REVIEW_SCHEMA = (
    "request_id bigint, seq bigint, txn_id bigint, user_id string, use_dt timestamp_ntz, price double, label int, "
    "probability double, predicted_label int, classification_type string, highlight string"
)


def _folder(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else job_folder(spark, name)


def _payments(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    stream = read_payment_stream(spark, tables_dir, max_files_per_trigger)
    check_roles(stream, ROLES)
    return stream


def incremental_classify_append(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Classify payments at 0.5 as they arrive and append them to a classified table.

    Every input row becomes one output row, redeliveries and late rows included.
    """
    out = _folder(spark, out_dir, "classify_append")
    classified = classify_outcomes(_payments(spark, tables_dir, max_files_per_trigger), ROLES, DEFAULT_THRESHOLD)
    run_until_caught_up(append_files(classified, f"{out}/classified", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/classified")


def _four_rows(counts: DataFrame) -> DataFrame:
    rows = [
        F.struct(F.lit(i + 1).cast("long").alias("position"), F.lit(k).alias("classification_type"), F.col(k.lower()).alias("n"))
        for i, k in enumerate(OUTCOMES)
    ]
    return counts.select(F.inline(F.array(*rows)))


def stream_outcome_counts(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running TP, FP, TN, FN counts at 0.5 as four rows."""
    out = _folder(spark, out_dir, "stream_outcome_counts")
    classified = classify_outcomes(_payments(spark, tables_dir, max_files_per_trigger), ROLES, DEFAULT_THRESHOLD)
    totals = classified.agg(*[count_kind(F.col(KIND), k).alias(k.lower()) for k in OUTCOMES])
    run_until_caught_up(replace_each_batch(totals, f"{out}/counts", f"{out}/checkpoint", _four_rows))
    return spark.read.parquet(f"{out}/counts")


def stream_threshold_sweep(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Counts, recall and precision at every default-grid threshold, kept current.

    The state is one row of positives and negatives per threshold bin.
    """
    out = _folder(spark, out_dir, "stream_threshold_sweep")
    thresholds = grid_thresholds(read_threshold_grid(spark, tables_dir), "default")
    label, score = F.col(ROLES.label), F.col(ROLES.score)
    stream = _payments(spark, tables_dir, max_files_per_trigger)
    bins = (
        stream.filter(scorable(label, score))
        .groupBy(threshold_bin(score, thresholds).alias("_sa_bin"))
        .agg(F.count_if(label == 1).alias("pos"), F.count_if(label == 0).alias("neg"))
    )
    run_until_caught_up(
        replace_each_batch(bins, f"{out}/sweep", f"{out}/checkpoint", lambda b: sweep_from_bins(b, thresholds))
    )
    return spark.read.parquet(f"{out}/sweep")


def stream_pr_curve(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The tie-aware three-decimal curve, kept current; the state is one row per bucket."""
    out = _folder(spark, out_dir, "stream_pr_curve")
    label = F.col(ROLES.label)
    stream = _payments(spark, tables_dir, max_files_per_trigger)
    buckets = (
        stream.filter(valid_label(label))
        .groupBy(score_bucket(F.col(ROLES.score), 3).alias("score_bucket"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("n"),
            F.count_if(label == 1).cast("long").alias("_sa_pos"),
            F.count_if(label == 0).cast("long").alias("_sa_neg"),
        )
    )
    run_until_caught_up(replace_each_batch(buckets, f"{out}/curve", f"{out}/checkpoint", curve_from_buckets))
    return spark.read.parquet(f"{out}/curve")


def stream_daily_outcome_counts(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Outcome counts per payment day at 0.5; late rows count on the day they happened.

    State is one row per day, so it is kept for good and no row is ever too late, whatever
    times other rows carry; rows without a payment time are not counted.
    """
    out = _folder(spark, out_dir, "stream_daily_outcome_counts")
    classified = classify_outcomes(_payments(spark, tables_dir, max_files_per_trigger), ROLES, DEFAULT_THRESHOLD)
    daily = (
        classified.filter(F.col(ROLES.time).isNotNull())
        .groupBy(F.to_date(ROLES.time).alias("day"))
        .agg(F.count(F.lit(1)).cast("long").alias("n_rows"), *[count_kind(F.col(KIND), k).alias(k.lower()) for k in OUTCOMES])
    )
    run_until_caught_up(append_versions(daily, f"{out}/daily", f"{out}/checkpoint", ["day"]))
    return latest_versions(spark, f"{out}/daily", ["day"], ["day", "n_rows", "tp", "fp", "tn", "fn"])


def stream_user_extents(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Each user's row count, first and last payment time and price range, kept current."""
    out = _folder(spark, out_dir, "stream_user_extents")
    stream = _payments(spark, tables_dir, max_files_per_trigger)
    extents = (
        stream.filter(F.col(ROLES.entity).isNotNull())
        .groupBy(ROLES.entity)
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_rows"),
            F.min(ROLES.time).alias("first_ts"),
            F.max(ROLES.time).alias("last_ts"),
            F.min(ROLES.amount).alias("min_price"),
            F.max(ROLES.amount).alias("max_price"),
        )
    )
    run_until_caught_up(append_versions(extents, f"{out}/extents", f"{out}/checkpoint", [ROLES.entity]))
    columns = [ROLES.entity, "n_rows", "first_ts", "last_ts", "min_price", "max_price"]
    return latest_versions(spark, f"{out}/extents", [ROLES.entity], columns)


def stream_error_entities(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The (kind, user) pairs with a false positive or negative at 0.5, each emitted once."""
    out = _folder(spark, out_dir, "stream_error_entities")
    classified = classify_outcomes(_payments(spark, tables_dir, max_files_per_trigger), ROLES, DEFAULT_THRESHOLD)
    pairs = (
        classified.filter(F.col(KIND).isin(*ERROR_KINDS) & F.col(ROLES.entity).isNotNull())
        .select(F.col(KIND).alias("classification_type"), F.col(ROLES.entity))
        .dropDuplicates()
    )
    run_until_caught_up(append_files(pairs, f"{out}/pairs", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/pairs")


def stream_dedupe_payments(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Pass each payment on once, dropping redeliveries of a txn_id within three days.

    Each micro-batch keeps its earliest delivery of every txn_id, then drops the txn_ids
    already written by earlier batches whose delivery falls within three days before the
    batch's earliest arrival (the output's Parquet statistics let that read skip older
    files). A batch writes only its own ``batch_id`` folder, so a re-run replaces it.
    """
    out = _folder(spark, out_dir, "stream_dedupe")
    stream = _payments(spark, tables_dir, max_files_per_trigger)
    columns = stream.columns

    def write(batch: DataFrame, batch_id: int) -> None:
        firsts = dedupe_deliveries(batch, "txn_id", "ingest_ts")
        earliest = batch.agg(F.min("ingest_ts")).first()[0]
        if earliest is None:
            return
        try:
            written = spark.read.parquet(f"{out}/payments")
        except AnalysisException:
            written = None
        if written is not None:
            horizon = F.lit(earliest).cast("timestamp_ntz") - F.expr(f"INTERVAL {REDELIVERY_WINDOW}")
            recent = written.filter((F.col("batch_id") < batch_id) & (F.col("ingest_ts") >= horizon)).select("txn_id")
            firsts = firsts.join(recent, "txn_id", "left_anti")
        firsts.select(*columns).write.mode("overwrite").parquet(f"{out}/payments/batch_id={batch_id}")

    query = (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    try:
        return spark.read.parquet(f"{out}/payments").select(*columns)
    except AnalysisException:
        return spark.createDataFrame([], stream.schema)


def stream_error_histories(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Whole time-ordered histories of users with a false negative at 0.5, kept current.

    Each micro-batch appends its classified rows to a history table and records users
    whose first false negative it brings. Every user touched by the batch who has a false
    negative so far -- including one whose late rows change the order -- gets the whole
    history re-numbered and written as a new version; the result is each user's newest
    version.
    """
    out = _folder(spark, out_dir, "stream_error_histories")
    stream = classify_outcomes(_payments(spark, tables_dir, max_files_per_trigger), ROLES, DEFAULT_THRESHOLD)
    user = ROLES.entity

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/classified/batch_id={batch_id}")
        batch = spark.read.parquet(f"{out}/classified/batch_id={batch_id}")
        fn_users = batch.filter((F.col(KIND) == "FN") & F.col(user).isNotNull()).select(user).distinct()
        fn_users.write.mode("overwrite").parquet(f"{out}/fn_users/batch_id={batch_id}")
        known_fn = spark.read.parquet(f"{out}/fn_users").filter(F.col("batch_id") <= batch_id).select(user).distinct()
        touched = batch.filter(F.col(user).isNotNull()).select(user).distinct().join(known_fn, user, "left_semi")
        so_far = spark.read.parquet(f"{out}/classified").filter(F.col("batch_id") <= batch_id).drop("batch_id")
        history = keep_matching(so_far, touched, [user]).select(*so_far.columns)
        error_histories(history, ROLES, ("FN",)).write.mode("overwrite").parquet(f"{out}/histories/batch_id={batch_id}")

    query = (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    try:
        versions = spark.read.parquet(f"{out}/histories")
    except AnalysisException:
        # No batch has run yet: the histories are empty.
        return spark.createDataFrame([], stream.schema.add("seq", "long"))
    newest = versions.groupBy(user).agg(F.max("batch_id").alias("batch_id"))
    latest = versions.join(newest, [user, "batch_id"], "left_semi")
    return latest.select(*stream.columns, "seq")


def stream_alarm_cases(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Each user's alarms at 0.5 grouped into cases, and whether a case held any fraud.

    The stream keeps only the alarms, a small share of all payments, with the columns that
    cases need. Cases are made up from them when read, so an alarm may come however late and
    extend a case or join two, and no case that has been replaced is ever seen.
    """
    out = _folder(spark, out_dir, "stream_alarm_cases")
    classified = classify_outcomes(_payments(spark, tables_dir, max_files_per_trigger), ROLES, DEFAULT_THRESHOLD)
    alarms = classified.filter((F.col("predicted_label") == 1) & F.col(ROLES.entity).isNotNull() & F.col(ROLES.time).isNotNull())
    kept = alarms.select(ROLES.entity, "txn_id", ROLES.time, ROLES.label)
    run_until_caught_up(append_files(kept, f"{out}/alarms", f"{out}/checkpoint"))
    return alarm_cases(spark.read.schema(kept.schema).parquet(f"{out}/alarms"), ROLES)


def stream_lookup_review(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Answer analyst lookups as they arrive with the requested user's classified history
    as known at request time (payments that had arrived by then), at the request's
    threshold, numbered by time with error highlights.

    Each micro-batch keeps the histories of the users its requests name, once each, and for
    every qualifying request which part of them it gets. Many requests name the same users, so
    their rows are made from these two tables only when read.
    """
    out = _folder(spark, out_dir, "stream_lookup_review")
    stream = read_table_stream(spark, tables_dir, "user_lookups", max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        requests = materialize(parse_requests(batch, known_at="requested_at"), "requests")
        histories, answers = f"{out}/histories/batch_id={batch_id}", f"{out}/answers/batch_id={batch_id}"
        history_blocks(read_payments(spark, tables_dir), requests, ROLES).write.mode("overwrite").parquet(histories)
        answer_requests(requests, spark.read.parquet(histories), ROLES).write.mode("overwrite").parquet(answers)

    query = (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    try:
        answers = spark.read.parquet(f"{out}/answers")
    except AnalysisException:
        # No request has arrived yet.
        return spark.createDataFrame([], _REVIEW_SCHEMA)
    return answered_histories(answers, spark.read.parquet(f"{out}/histories"), ROLES, within=("batch_id",))
