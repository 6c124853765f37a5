"""Hand-worked expectations on eight payments."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

import pytest

from score_audit.operators import curves, entities, metrics, sweeps
from score_audit.operators.outcomes import classify_outcomes
from tests.helpers import GOLDEN_ROLES, golden

R = GOLDEN_ROLES


def _classified(spark, t=0.5):
    return classify_outcomes(golden(spark), R, t)


def test_outcomes_at_half(spark):
    kinds = {r.txn_id: r.classification_type for r in _classified(spark).collect()}
    assert kinds == {1: "TN", 2: "TP", 3: "FN", 4: "FP", 5: "TP", 6: "TN", 7: "FP", 8: "TN"}


@pytest.mark.parametrize(
    "t, counts, ratios",
    [
        (0.50, (2, 2, 3, 1), ("0.6667", "0.5000")),
        (0.70, (1, 1, 4, 2), ("0.3333", "0.5000")),
        (0.75, (1, 0, 5, 2), ("0.3333", "1.0000")),
        (0.95, (0, 0, 5, 3), ("0.0000", "0.0000")),
    ],
)
def test_confusion_report_and_sweep(spark, t, counts, ratios):
    report = [r.value for r in metrics.confusion_report(_classified(spark, t)).orderBy("position").collect()]
    assert report == [str(c) for c in counts] + list(ratios)
    sweep = sweeps.threshold_sweep(golden(spark), R, [0.5, 0.7, 0.75, 0.95]).filter(f"threshold = {t}").first()
    assert (sweep.tp, sweep.fp, sweep.tn, sweep.fn) == counts


def test_error_entities_in_text_order(spark):
    rows = entities.error_entities(_classified(spark), R).orderBy("classification_type", "position").collect()
    assert [(r.classification_type, r.position, r.user_id) for r in rows] == [("FN", 1, "10"), ("FP", 1, "2"), ("FP", 2, "3")]
    combined = entities.error_entities_combined(_classified(spark), R).orderBy("position").collect()
    assert [r.user_id for r in combined] == ["10", "2", "3"]


def test_error_histories(spark):
    fn = entities.error_histories(_classified(spark), R, ("FN",)).collect()
    assert sorted((r.txn_id, r.seq) for r in fn) == [(1, 1), (2, 2), (3, 3)]
    fp = entities.error_histories(_classified(spark), R, ("FP",)).collect()
    assert sorted(r.txn_id for r in fp) == [4, 5, 6, 7]
    assert "4" not in {r.user_id for r in fp}


def test_tie_aware_curve(spark):
    points = {r.score_bucket: (r.recall, r.precision) for r in curves.pr_curve(golden(spark), R).collect()}
    expected = {0.9: (1 / 3, 1.0), 0.7: (1 / 3, 0.5), 0.5: (2 / 3, 0.5), 0.4: (1.0, 0.6), 0.2: (1.0, 0.5), 0.1: (1.0, 3 / 8)}
    assert points.keys() == expected.keys()
    for bucket, (rec, prec) in expected.items():
        assert points[bucket] == pytest.approx((rec, prec))


def test_ranked_curve(spark):
    rows = curves.pr_curve_ranked(golden(spark), R).orderBy("rank").collect()
    assert [r.txn_id for r in rows] == [2, 7, 4, 5, 3, 6, 1, 8]
    precision = [Fraction(1), Fraction(1, 2), Fraction(1, 3), Fraction(1, 2), Fraction(3, 5), Fraction(1, 2), Fraction(3, 7), Fraction(3, 8)]
    recall = [Fraction(1, 3)] * 3 + [Fraction(2, 3)] + [Fraction(1)] * 4
    assert [r.precision for r in rows] == pytest.approx([float(p) for p in precision])
    assert [r.recall for r in rows] == pytest.approx([float(r) for r in recall])


def test_ranked_curve_meets_tie_aware_curve_at_bucket_ends(spark):
    tie_aware = {r.score_bucket: (r.recall, r.precision) for r in curves.pr_curve(golden(spark), R).collect()}
    ranked = curves.pr_curve_ranked(golden(spark), R).orderBy("rank").collect()
    last = {}
    for r in ranked:
        last[r.bucket] = (r.recall, r.precision)
    assert last.keys() == tie_aware.keys()
    for bucket, point in tie_aware.items():
        assert last[bucket] == pytest.approx(point)


def test_history_segments(spark):
    rows = entities.history_segments(golden(spark), R).collect()
    got = sorted((r.user_id, r.seq, r.segment_class) for r in rows)
    assert got == [("10", 1, "Normal"), ("10", 2, "Fraud"), ("2", 1, "Normal"), ("2", 2, "Fraud")]
    first = [r for r in rows if r.user_id == "10" and r.seq == 1][0]
    assert first.start_day == pytest.approx(19723 + 9 / 24)
    assert (first.start_price, first.end_price) == (100.0, 400.0)


def test_history_extents(spark):
    row = [r for r in entities.history_extents(golden(spark), R).collect() if r.user_id == "10"][0]
    assert (row.first_ts, row.last_ts) == (dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 1, 3, 9))
    assert (row.min_price, row.max_price) == (100.0, 400.0)


def test_error_entities_sweep_matches_per_threshold_lists(spark):
    grid = [0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95]
    swept = {(r.threshold, r.classification_type, r.user_id) for r in sweeps.error_entities_sweep(golden(spark), R, grid).collect()}
    direct = set()
    for t in grid:
        for r in entities.error_entities(_classified(spark, t), R).collect():
            direct.add((t, r.classification_type, r.user_id))
    assert swept == direct
