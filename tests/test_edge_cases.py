"""Decisions on awkward input: empty tables, missing values, bad labels, ties, types."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from score_audit.functions.ratios import four_decimal_text
from score_audit.operators import curves, entities, metrics, sweeps
from score_audit.operators.outcomes import classify_outcomes, predict_label, rows_by_outcome
from score_audit.roles import Roles, bind_scored_table
from score_audit.sources.tables import SchemaError
from tests.helpers import GOLDEN_ROLES, GOLDEN_SCHEMA, golden

R = GOLDEN_ROLES
NAN = float("nan")


def _rows(spark, rows):
    return spark.createDataFrame(rows, GOLDEN_SCHEMA)


def _row(txn, user="u", ts=dt.datetime(2024, 1, 1), price=10.0, label=0, p=0.1):
    return (txn, user, ts, price, label, p)


def test_empty_table(spark):
    empty = _rows(spark, [])
    c = classify_outcomes(empty, R)
    assert [r.n for r in metrics.outcome_counts(c).orderBy("position").collect()] == [0, 0, 0, 0]
    assert [r.value for r in metrics.confusion_report(c).orderBy("position").collect()] == ["0"] * 4 + ["0.0000"] * 2
    pr = metrics.precision_recall(c).first()
    assert (pr.recall, pr.precision) == (0.0, 0.0)
    assert curves.pr_curve(empty, R).count() == 0
    assert curves.pr_curve_ranked(empty, R).count() == 0
    sweep = sweeps.threshold_sweep(empty, R, [0.5, 0.9]).collect()
    assert sorted((r.threshold, r.tp, r.fp, r.tn, r.fn) for r in sweep) == [(0.5, 0, 0, 0, 0), (0.9, 0, 0, 0, 0)]
    assert entities.error_histories(c, R).count() == 0
    assert entities.history_segments(empty, R).count() == 0


def test_missing_and_nan_scores_get_no_prediction(spark):
    df = _rows(spark, [_row(1, p=None, label=1), _row(2, p=NAN, label=1), _row(3, p=0.9, label=1)])
    rows = {r.txn_id: (r.predicted_label, r.classification_type) for r in classify_outcomes(df, R).collect()}
    assert rows == {1: (None, None), 2: (None, None), 3: (1, "TP")}
    curve = curves.pr_curve(df, R).collect()
    assert max(curve, key=lambda r: r.tp_cum).score_bucket is None
    null_bucket = [r for r in curve if r.score_bucket is None][0]
    assert (null_bucket.n, null_bucket.tp_cum, null_bucket.recall) == (2, 3, 1.0)


def test_labels_outside_zero_one_get_no_outcome_and_leave_curves(spark):
    df = _rows(spark, [_row(1, label=None, p=0.9), _row(2, label=2, p=0.9), _row(3, label=1, p=0.9)])
    kinds = {r.txn_id: r.classification_type for r in classify_outcomes(df, R).collect()}
    assert kinds == {1: None, 2: None, 3: "TP"}
    assert [r.n for r in curves.pr_curve(df, R).collect()] == [1]
    sweep = sweeps.threshold_sweep(df, R, [0.5]).first()
    assert (sweep.tp, sweep.fp, sweep.tn, sweep.fn) == (1, 0, 0, 0)


def test_boolean_label_is_bound_as_integer(spark):
    schema = T.StructType([f if f.name != "label" else T.StructField("label", T.BooleanType()) for f in GOLDEN_SCHEMA.fields])
    df = spark.createDataFrame([(1, "u", dt.datetime(2024, 1, 1), 1.0, True, 0.7), (2, "u", dt.datetime(2024, 1, 2), 1.0, False, 0.7)], schema)
    bound, roles = bind_scored_table(df)
    assert bound.schema["label"].dataType == T.IntegerType()
    assert sorted(r.classification_type for r in classify_outcomes(bound, roles).collect()) == ["FP", "TP"]


@pytest.mark.parametrize(
    "change, message",
    [
        (lambda df: df.drop("probability"), "score column"),
        (lambda df: df.withColumn("label", F.col("label").cast("double")), "label column"),
        (lambda df: df.withColumn("use_dt", F.col("use_dt").cast("string")), "time column"),
        (lambda df: df.withColumn("price", F.col("price").cast("string")), "amount column"),
    ],
)
def test_bind_rejects_missing_or_mistyped_roles(spark, change, message):
    with pytest.raises(SchemaError, match=message):
        bind_scored_table(change(golden(spark)))


@pytest.mark.parametrize("threshold", [-0.1, 1.5, float("nan"), True, "0.5"])
def test_bind_rejects_bad_thresholds(spark, threshold):
    with pytest.raises(SchemaError):
        bind_scored_table(golden(spark), threshold=threshold)


def test_no_positives(spark):
    df = _rows(spark, [_row(1, label=0, p=0.9), _row(2, label=0, p=0.1)])
    pr = metrics.precision_recall(classify_outcomes(df, R)).first()
    assert pr.recall == 0.0
    assert all(r.recall is None for r in curves.pr_curve(df, R).collect())
    assert all(r.recall is None for r in curves.pr_curve_ranked(df, R).collect())


def test_unrounded_score_decides_and_buckets_round_in_decimal(spark):
    df = _rows(spark, [_row(1, p=0.4996), _row(2, p=0.0625), _row(3, p=0.5015)])
    assert {r.txn_id: r.predicted_label for r in predict_label(df, R, 0.5).collect()} == {1: 0, 2: 0, 3: 1}
    assert sorted(r.score_bucket for r in curves.pr_curve(df, R).collect()) == [0.062, 0.5, 0.502]


def test_ratio_text_rounds_half_to_even(spark):
    rows = [_row(1, label=1, p=0.9)] + [_row(i, label=1, p=0.1) for i in range(2, 33)]
    report = {r.item: r.value for r in metrics.confusion_report(classify_outcomes(_rows(spark, rows), R)).collect()}
    assert report["Recall"] == "0.0312"
    # 1 / 20000 is exactly half of the last digit: it rounds to the even 0.0000.
    one_in_twenty_thousand = spark.range(1).select(four_decimal_text(F.lit(1), F.lit(20000)).alias("v"))
    assert one_in_twenty_thousand.first().v == "0.0000"


def test_integer_ids_and_unknown_lookups(spark):
    schema = T.StructType([f if f.name != "user_id" else T.StructField("user_id", T.LongType()) for f in GOLDEN_SCHEMA.fields])
    df = spark.createDataFrame([(1, 7, dt.datetime(2024, 1, 1), 1.0, 0, 0.1), (2, 8, dt.datetime(2024, 1, 1), 1.0, 0, 0.1)], schema)
    c = classify_outcomes(df, R)
    assert [r.txn_id for r in entities.entity_history(c, R, "7").collect()] == [1]
    assert entities.entity_history(c, R, "x").count() == 0


def test_null_user_counts_in_matrix_but_forms_no_entity(spark):
    df = _rows(spark, [_row(1, user=None, label=0, p=0.9), _row(2, user="a", label=0, p=0.9)])
    c = classify_outcomes(df, R)
    assert metrics.precision_recall(c).first().fp == 2
    assert [r.user_id for r in entities.error_entities(c, R).collect()] == ["a"]


def test_missing_time_sorts_last_and_ends_no_segment(spark):
    df = _rows(spark, [_row(1, ts=None), _row(2, ts=dt.datetime(2024, 1, 2)), _row(3, ts=dt.datetime(2024, 1, 1))])
    hist = entities.entity_history(classify_outcomes(df, R), R, "u").orderBy("seq").collect()
    assert [r.txn_id for r in hist] == [3, 2, 1]
    segs = entities.history_segments(df, R).collect()
    assert [(r.seq, r.start_ts, r.end_ts) for r in segs] == [(1, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2))]


def test_grid_threshold_compares_as_stored_double(spark):
    df = _rows(spark, [_row(1, label=1, p=0.85)])
    sweep = {r.threshold: r.tp for r in sweeps.threshold_sweep(df, R, [0.8, 0.85, 0.9]).collect()}
    assert sweep == {0.8: 1, 0.85: 1, 0.9: 0}


def test_reclassifying_replaces_derived_columns(spark):
    once = classify_outcomes(golden(spark), R, 0.5)
    twice = classify_outcomes(once, R, 0.7)
    assert twice.columns == once.columns
    assert {r.txn_id: r.classification_type for r in twice.collect()} == {
        r.txn_id: r.classification_type for r in classify_outcomes(golden(spark), R, 0.7).collect()
    }


def test_rows_by_outcome_honours_and_checks_the_kind(spark):
    c = classify_outcomes(golden(spark), R)
    assert sorted(r.txn_id for r in rows_by_outcome(c, "FN").collect()) == [3]
    with pytest.raises(ValueError):
        rows_by_outcome(c, "XX")


def test_nested_columns_ride_along(spark):
    df = golden(spark).withColumn("tags", F.array(F.lit("a"))).withColumn("meta", F.create_map(F.lit("k"), F.lit(1))).withColumn(
        "info", F.struct(F.lit(1).alias("x"))
    )
    c = classify_outcomes(df, R)
    hist = entities.error_histories(c, R, ("FN",))
    for r in hist.collect():
        assert (r.tags, r.meta, r.info.x) == (["a"], {"k": 1}, 1)


def test_roles_can_rename_columns(spark):
    df = golden(spark).withColumnRenamed("probability", "score").withColumnRenamed("user_id", "account")
    roles = Roles(entity="account", score="score", order_keys=("txn_id",))
    assert sorted(r.account for r in entities.error_entities(classify_outcomes(df, roles), roles).collect()) == ["10", "2", "3"]
