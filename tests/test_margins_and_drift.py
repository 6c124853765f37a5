"""Error margins against redraws of single users, and score drift against exact shares."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from score_audit.operators.drift import score_drift
from score_audit.operators.margins import recall_precision_margins
from score_audit.plans import batch
from score_audit.roles import DEFAULT_ROLES
from tests.helpers import GOLDEN_ROLES, golden

SCORABLE = "label IN (0, 1) AND NOT isnan(probability)"


def redrawn_ratios(path: str, threshold: float, redraws: int) -> tuple[np.ndarray, np.ndarray]:
    """Recall and precision with every user drawn on their own; a row without a user is one."""
    query = f"""SELECT count(*) FILTER (label = 1 AND probability >= {threshold}) AS tp, count(*) FILTER (label = 1 AND probability < {threshold}) AS fn,
                       count(*) FILTER (label = 0 AND probability >= {threshold}) AS fp
                FROM (SELECT *, row_number() OVER () AS i FROM read_parquet('{path}')) WHERE {SCORABLE}
                GROUP BY user_id, CASE WHEN user_id IS NULL THEN i END ORDER BY ALL"""
    tp, fn, fp = (c.astype(np.int64) for c in duckdb.sql(query).fetchnumpy().values())
    rng, sums = np.random.default_rng(3), []
    for _ in range(redraws):
        times = rng.poisson(1, len(tp))
        sums.append((times @ tp, times @ fn, times @ fp))
    tp, fn, fp = np.array(sums).T
    return tp / np.maximum(tp + fn, 1), tp / np.maximum(tp + fp, 1)


def test_margins_hold_95_percent_of_redraws(spark, data_root):
    rows = batch.recall_precision_margins(spark, f"{data_root}/sf0.01").collect()
    assert [r.threshold for r in sorted(rows)] == [round(0.5 + 0.05 * i, 2) for i in range(10)]
    for r in rows:
        if r.threshold not in (0.5, 0.75, 0.95):
            continue
        recalls, precisions = redrawn_ratios(f"{data_root}/sf0.01/payments.parquet", r.threshold, 6000)
        for values, low, high in ((recalls, r.recall_low, r.recall_high), (precisions, r.precision_low, r.precision_high)):
            assert (values < low).mean() <= 0.04 and (values <= low).mean() >= 0.01
            assert (values > high).mean() <= 0.04 and (values >= high).mean() >= 0.01


def test_margins_repeat_and_match_the_sweep(spark, data_root):
    tables = f"{data_root}/odd"
    first, second = (sorted(map(tuple, batch.recall_precision_margins(spark, tables).collect())) for _ in range(2))
    assert first == second
    sweep = sorted((r.threshold, r.recall, r.precision) for r in batch.threshold_sweep(spark, tables).collect())
    assert [(r[0], r[1], r[4]) for r in first] == sweep


def test_margins_without_rows(spark):
    rows = recall_precision_margins(golden(spark, []), GOLDEN_ROLES, [0.5, 0.9]).collect()
    assert sorted(map(tuple, rows)) == [(0.5, *[0.0] * 6), (0.9, *[0.0] * 6)]


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1", "odd"])
def test_drift_stays_within_its_error(spark, data_root, tables):
    query = f"SELECT strftime(use_dt, '%Y-%m') AS month, label, probability FROM read_parquet('{data_root}/{tables}/payments.parquet') WHERE {SCORABLE} AND use_dt IS NOT NULL"
    found = duckdb.sql(query).fetchnumpy()
    month, label, score = (np.asarray(found[c]) for c in ("month", "label", "probability"))
    rows = batch.score_drift_by_month(spark, f"{data_root}/{tables}").collect()
    assert sorted((r.month, r.label) for r in rows) == sorted(set(zip(month.tolist(), label.tolist(), strict=True)))
    for r in rows:
        own, every = np.sort(score[(month == r.month) & (label == r.label)]), np.sort(score[label == r.label])
        assert r.n == len(own) and r.p10 <= r.p50 <= r.p90
        for q, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert (own < value).mean() <= q + 0.005 and (own <= value).mean() >= q - 0.005
        gaps = np.searchsorted(own, every, "right") / len(own) - np.searchsorted(every, every, "right") / len(every)
        assert abs(r["shift"] - np.abs(gaps).max()) <= 0.005


def test_drift_of_no_rows_and_equal_months(spark):
    assert score_drift(golden(spark, []), DEFAULT_ROLES).count() == 0
    # Made up for the test: one month only, so nothing has moved.
    assert {r["shift"] for r in score_drift(golden(spark), DEFAULT_ROLES).collect()} == {0.0}
