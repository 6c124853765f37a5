"""Hand-worked answers for inputs that are easy to get wrong."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from score_audit.functions.text import parse_payment_time
from score_audit.operators.cleaning import validation_report
from score_audit.operators.metrics import outcome_counts
from score_audit.operators.outcomes import classify_outcomes
from score_audit.operators.sweeps import approx_error_user_counts
from score_audit.roles import Roles
from score_audit.sources.sinks import export_csv, read_csv_export
from score_audit.streaming.jobs import stream_daily_outcome_counts
from score_audit.sources.tables import PAYMENTS_SCHEMA
from tests.helpers import GOLDEN_ROLES, golden


def test_counts_follow_a_renamed_label(spark):
    rows = [(1, 0, 0.9), (0, 1, 0.9), (1, 0, 0.1), (0, 1, 0.1), (0, 1, 0.2)]
    df = spark.createDataFrame(rows, "truth int, label int, probability double")
    classified = classify_outcomes(df, Roles(label="truth"), 0.5)
    assert {r.classification_type: r.n for r in outcome_counts(classified).collect()} == {"TP": 1, "FP": 1, "TN": 2, "FN": 1}


def test_missing_values_are_counted_over_the_whole_table(spark):
    rows = [(1, None, None, 5.0, 0, 0.1), (2, "a", None, None, None, 0.1), (3, "b", dt.datetime(2024, 1, 1), 1.0, 1, None)]
    report = validation_report(golden(spark, rows), GOLDEN_ROLES).collect()
    assert len(report) == 6 and {(r.null_user, r.null_time, r.null_price) for r in report} == {(1, 2, 1)}


def test_an_empty_user_id_is_a_user(spark):
    rows = [(1, "", None, 1.0, 0, 0.9), (2, "a", None, 1.0, 0, 0.9), (3, None, None, 1.0, 0, 0.9)]
    assert approx_error_user_counts(golden(spark, rows), GOLDEN_ROLES, [0.5]).first().fp_users == 2.0


def test_text_like_the_null_mark_survives_csv(spark, scratch):
    df = spark.createDataFrame([("\\N",), ("\\\\N",), (None,), ("",), ("N",), ("\\N\n",)], "t string").withColumn("n", F.lit(1))
    export_csv(df, f"{scratch}/csv")
    back = read_csv_export(spark, f"{scratch}/csv", df.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_time_text_with_a_line_break_is_no_time(spark):
    df = spark.createDataFrame([("2024-06-01 12:34:56\n",), ("2024-06-01 12:34:56",)], "t string")
    assert [r.v is None for r in df.select(parse_payment_time(F.col("t")).alias("v")).collect()] == [True, False]


def test_a_future_payment_hides_no_later_ones(spark, scratch):
    """Made-up payments in three files; the first is dated far ahead."""
    days = [dt.datetime(2030, 1, 1), dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)]
    for i, day in enumerate(days):
        row = {"txn_id": i, "user_id": "1", "shop_id": "1", "use_dt": day, "price": 1.0, "discount": 0.0, "pay_method": "card", "label": 1, "probability": 0.9, "ingest_ts": dt.datetime(2024, 1, 3)}
        one = spark.createDataFrame([tuple(row[f.name] for f in PAYMENTS_SCHEMA.fields)], PAYMENTS_SCHEMA)
        one.coalesce(1).write.mode("append").parquet(f"{scratch}/payments.parquet")
    counted = stream_daily_outcome_counts(spark, scratch, f"{scratch}/out", max_files_per_trigger=1).collect()
    assert {(r.day, r.tp) for r in counted} == {(d.date(), 1) for d in days}
