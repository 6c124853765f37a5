"""Recalibrated scores against a plain isotonic regression."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from score_audit.operators.calibration import fit_calibration, recalibrate
from score_audit.plans import batch
from tests.helpers import GOLDEN_ROLES, golden


def expected_values(rows) -> dict[float, float]:
    """Value of each fitted score: the least, over all scores from it on, of the most that a
    stretch of scores up to there has on average."""
    counts = defaultdict(lambda: [0, 0])
    for r in rows:
        if r.label in (0, 1) and r.probability is not None and not math.isnan(r.probability):
            counts[r.probability][0] += r.label
            counts[r.probability][1] += 1
    scores = sorted(counts)
    frauds, n = [0], [0]
    for s in scores:
        frauds.append(frauds[-1] + counts[s][0])
        n.append(n[-1] + counts[s][1])
    best = [math.inf] * len(scores)
    for j in range(1, len(n)):
        most = -math.inf
        for i in range(j):
            most = max(most, (frauds[j] - frauds[i]) / (n[j] - n[i]))
            best[i] = min(best[i], most)
    return dict(zip(scores, best, strict=True))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_recalibrated_scores_equal_isotonic_regression(spark, data_root, scratch, tables):
    rows = batch.recalibrated_payments(spark, f"{data_root}/{tables}", scratch).collect()
    payments = spark.read.parquet(f"{data_root}/{tables}/payments.parquet")
    assert len(rows) == payments.count() and rows[0].asDict().keys() - set(payments.columns) == {"calibrated_probability"}
    expected = expected_values(rows)
    known = sorted(expected)
    for r in rows:
        if r.probability is None or math.isnan(r.probability):
            assert r.calibrated_probability is None
        else:
            fitted = max((s for s in known if s <= r.probability), default=known[0])
            assert math.isclose(r.calibrated_probability, expected[fitted], abs_tol=1e-12)
    assert {"score", "value"} == set(spark.read.parquet(f"{scratch}/calibration").columns)


def test_scores_without_a_fitted_one_and_grouped_steps(spark):
    # Payments made up for the test: five steps, then scores between, below and above them.
    fit = [(i, "1", None, 1.0, int(i % 5 < s), s / 10) for s in range(6) for i in range(5)]
    ask = [(i, "1", None, 1.0, None, p) for i, p in enumerate([-1.0, 0.05, 0.1, 0.39, 7.0, None, float("nan")])]
    for most in (10_000, 2, 1):
        steps = fit_calibration(golden(spark, fit), GOLDEN_ROLES)
        got = [r.calibrated_probability for r in sorted(recalibrate(golden(spark, ask), steps, GOLDEN_ROLES, max_lookup=most).collect())]
        assert got == [0.0, 0.0, 0.2, 0.6, 1.0, None, None]
    empty = fit_calibration(golden(spark, []), GOLDEN_ROLES)
    assert {r.calibrated_probability for r in recalibrate(golden(spark, ask), empty, GOLDEN_ROLES).collect()} == {None}
