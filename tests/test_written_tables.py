"""The tables that jobs write beside what they return."""

from __future__ import annotations

from pyspark.sql import functions as F

from score_audit.operators.outcomes import classify_outcomes
from score_audit.plans import batch
from score_audit.sources.tables import read_cohort_payments, read_payments


def rows_of(df):
    # As text, in which NaN equals NaN.
    return sorted(repr(tuple(r)) for r in df.collect())


def test_quarantine_and_rerun_of_the_load(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    payments = read_payments(spark, tables)
    for _ in range(2):
        loaded = batch.load_scored_payments(spark, tables, scratch)
        quarantine = spark.read.parquet(f"{scratch}/quarantine")
        # A second run replaces both tables.
        assert loaded.count() + quarantine.count() == payments.count()
    bad = F.coalesce(~F.col("label").isin(0, 1) | F.isnan("probability") | ~F.col("probability").between(0, 1), F.lit(True))
    assert rows_of(quarantine.drop("reason")) == rows_of(payments.where(bad))
    assert quarantine.where("reason IS NULL OR reason = 'valid'").isEmpty()


def test_user_lists_of_the_start_up_and_of_every_threshold(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    batch.startup_confusion_report(spark, tables, f"{scratch}/start")
    listed = spark.read.parquet(f"{scratch}/start/error_users")
    errors = classify_outcomes(read_payments(spark, tables)).where("classification_type IN ('FP', 'FN') AND user_id IS NOT NULL")
    assert rows_of(listed.select("classification_type", "user_id")) == rows_of(errors.select("classification_type", "user_id").distinct())
    batch.threshold_grid_walk(spark, tables, f"{scratch}/walk")
    assert rows_of(spark.read.parquet(f"{scratch}/walk/error_users")) == rows_of(batch.error_entities_sweep(spark, tables))


def test_unparsed_times_of_each_cohort(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    batch.combined_cohort_report(spark, tables, scratch)
    good = r"^ *[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})? *$"
    time = F.col("use_dt")
    bad = time.isNotNull() & (~time.rlike(good) | F.trim(time).try_cast("timestamp_ntz").isNull())
    expected = read_cohort_payments(spark, tables).groupBy("cohort").agg(F.count_if(bad), F.count(F.lit(1)))
    assert rows_of(spark.read.parquet(f"{scratch}/unparsed_times")) == rows_of(expected)
