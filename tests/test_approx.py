"""Approximate jobs against exact answers computed by SQL."""

from __future__ import annotations

import pytest

from score_audit.plans import batch
from score_audit.plans.reference_sql import reference_sql
from tests.compare import duckdb_result

SQL = reference_sql()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_quantile_curve_hits_its_shares_and_is_exact(spark, data_root, tables):
    tables_dir = f"{data_root}/{tables}"
    rows = batch.approx_pr_curve(spark, tables_dir).collect()
    assert sorted(r.k for r in rows) == list(range(1, 1001))
    valid = "label IN (0, 1) AND probability IS NOT NULL AND NOT isnan(probability)"
    _, [(n, p)] = duckdb_result(tables_dir, f"SELECT count(*), count(*) FILTER (WHERE label = 1) FROM payments WHERE {valid}")
    thresholds = sorted({r.threshold for r in rows})
    values = ", ".join(f"({t!r}::DOUBLE)" for t in thresholds)
    _, counts = duckdb_result(
        tables_dir,
        f"SELECT t, count(*) FILTER (WHERE label = 1 AND probability >= t), count(*) FILTER (WHERE label = 0 AND probability >= t) "
        f"FROM (VALUES {values}) AS v(t) JOIN payments ON {valid} GROUP BY t",
    )
    exact = {t: (tp, fp) for t, tp, fp in counts}
    # Best share any valid score can reach for each k: a tie heavier than 0.002 of the rows
    # can leave no score within 0.001 of k / 1000, and then the closest one is wanted.
    _, best = duckdb_result(
        tables_dir,
        f"""WITH d AS (SELECT probability AS s, count(*) AS c FROM payments WHERE {valid} GROUP BY 1),
                  g AS (SELECT s, sum(c) OVER (ORDER BY s DESC) AS ge FROM d),
                  k AS (SELECT range AS k FROM range(1, 1001))
             SELECT k, min(abs(ge * 1000 - k * {n})) FROM k, g GROUP BY k""",
    )
    best_gap = {k: gap for k, gap in best}
    for r in rows:
        assert (r.tp, r.fp) == exact[r.threshold]
        gap = abs((r.tp + r.fp) * 1000 - r.k * n)
        assert gap == best_gap[r.k]
        if best_gap[r.k] <= n:
            assert abs((r.tp + r.fp) / n - r.k / 1000) <= 0.001 + 1e-12
        assert r.recall == pytest.approx(r.tp / p)
        assert r.precision == pytest.approx(r.tp / (r.tp + r.fp))
