"""The bound-table facade gives the same answers as the operators."""

from __future__ import annotations

from pyspark.sql import functions as F

from score_audit import ScoredTable
from tests.helpers import golden


def test_facade_reports_and_rebinds(spark):
    table = ScoredTable.bind(golden(spark), order_keys=("txn_id",))
    assert [r.value for r in table.confusion_report().orderBy("position").collect()] == ["2", "2", "3", "1", "0.6667", "0.5000"]
    stricter = table.with_threshold(0.75)
    assert stricter.threshold == 0.75 and table.threshold == 0.5
    assert [r.value for r in stricter.confusion_report().orderBy("position").collect()][:4] == ["1", "0", "5", "2"]
    assert stricter.classified().columns == table.classified().columns
    assert sorted(r.txn_id for r in table.error_histories().collect()) == [1, 2, 3]
    at_each = table.error_histories_at_thresholds([0.3, 0.95]).collect()
    assert sorted((r.threshold, r.txn_id) for r in at_each) == [(0.95, n) for n in (1, 2, 3, 4, 5, 6)]
    assert {r.txn_id: round(r.recall, 4) for r in table.pr_curve_points().collect()}[3] == 1.0
    assert sorted((r.user_id, r.n_missed) for r in table.fraud_episodes().collect()) == [("10", 1), ("2", 0)]
    assert [r.txn_id for r in table.entity_history("2").orderBy("seq").collect()] == [4, 5, 6]


def test_facade_exports_a_history(spark, scratch):
    table = ScoredTable.bind(golden(spark), order_keys=("txn_id",))
    assert table.export_history_csv("10", f"{scratch}/ten")
    assert not table.export_history_csv("nobody", f"{scratch}/nobody")


def test_facade_watches_and_explains_the_model(spark):
    table = ScoredTable.bind(golden(spark).withColumn("shop_id", F.lit("1")), order_keys=("txn_id",))
    before = {r.txn_id: (r.n_before, r.n_day_before, r.max_price_before, r.new_shop) for r in table.error_context().collect()}
    assert before == {3: (2, 1, 400.0, False), 4: (0, 0, None, True), 7: (0, 0, None, True)}
    # Frauds score 0.4, 0.5 and 0.9; of the two rows with 0.5 one is a fraud, and 0.7 is none.
    values = {r.txn_id: round(r.calibrated_probability, 4) for r in table.recalibrated().collect()}
    assert values == {1: 0.0, 8: 0.0, 6: 0.0, 3: 0.5, 4: 0.5, 5: 0.5, 7: 0.5, 2: 1.0}
    margins = table.recall_precision_margins([0.5]).first()
    assert 0.0 <= margins.recall_low <= margins.recall <= margins.recall_high <= 1.0
    assert {r["shift"] for r in table.score_drift().collect()} == {0.0} and table.threshold_backtest().count() == 0
