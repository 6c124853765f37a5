"""Laws that hold for any input, checked on small random tables."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from score_audit.operators import curves, entities, metrics, sweeps
from score_audit.operators.outcomes import classify_outcomes
from tests.helpers import GOLDEN_ROLES, golden

R = GOLDEN_ROLES
GRID = [0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95]

scores = st.one_of(
    st.sampled_from([0.5, 0.55, 0.85, 0.0, 1.0, None, float("nan")]),
    st.floats(min_value=0, max_value=1, allow_nan=False),
    st.integers(0, 1000).map(lambda i: i / 1000),
)
rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "10", "2", None]),
        st.integers(0, 5).map(lambda d: dt.datetime(2024, 1, 1) + dt.timedelta(days=d)),
        st.sampled_from([0, 1, 1, 0, 2, None]),
        scores,
    ),
    min_size=0,
    max_size=25,
)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _table(spark, data, partitions):
    built = [(i, u, t, 1.0, lab, p) for i, (u, t, lab, p) in enumerate(data)]
    return golden(spark, built).repartition(partitions)


def _valid(data):
    return sum(1 for _, _, lab, p in data if lab in (0, 1) and p is not None and p == p)


@SETTINGS
@given(data=rows, partitions=st.integers(1, 4))
def test_sweep_laws_and_agreement_with_single_threshold(spark, data, partitions):
    df = _table(spark, data, partitions)
    sweep = sorted(sweeps.threshold_sweep(df, R, GRID).collect(), key=lambda r: r.threshold)
    for a, b in zip(sweep, sweep[1:]):
        assert b.tp <= a.tp and b.fp <= a.fp
        assert a.tp + a.fn == b.tp + b.fn and a.fp + a.tn == b.fp + b.tn
    for r in sweep:
        assert r.tp + r.fp + r.tn + r.fn == _valid(data)
        single = metrics.precision_recall(classify_outcomes(df, R, r.threshold)).first()
        assert (single.tp, single.fp, single.tn, single.fn) == (r.tp, r.fp, r.tn, r.fn)
        assert (single.recall, single.precision) == (r.recall, r.precision)


@SETTINGS
@given(data=rows, partitions=st.integers(1, 4))
def test_user_sweep_equals_user_lists_at_each_threshold(spark, data, partitions):
    df = _table(spark, data, partitions)
    swept = {(r.threshold, r.classification_type, r.user_id) for r in sweeps.error_entities_sweep(df, R, GRID).collect()}
    direct = set()
    for t in GRID:
        for r in entities.error_entities(classify_outcomes(df, R, t), R).collect():
            direct.add((t, r.classification_type, r.user_id))
    assert swept == direct


@SETTINGS
@given(data=rows, partitions=st.integers(1, 4))
def test_ranked_curve_meets_tie_aware_curve(spark, data, partitions):
    df = _table(spark, data, partitions)
    tie_aware = {r.score_bucket: (r.tp_cum, r.recall, r.precision) for r in curves.pr_curve(df, R).collect()}
    last = {}
    for r in sorted(curves.pr_curve_ranked(df, R).collect(), key=lambda r: r.rank):
        last[r.bucket] = (r.tp_cum, r.recall, r.precision)
    assert last.keys() == tie_aware.keys()
    for bucket, (tp, recall, precision) in tie_aware.items():
        assert last[bucket][0] == tp
        assert last[bucket][1] == recall or abs(last[bucket][1] - recall) < 1e-12
        assert abs(last[bucket][2] - precision) < 1e-12


@SETTINGS
@given(data=rows)
def test_histories_do_not_depend_on_partitioning(spark, data):
    one = entities.error_histories(classify_outcomes(_table(spark, data, 1), R), R, ("FP", "FN")).collect()
    many = entities.error_histories(classify_outcomes(_table(spark, data, 4), R), R, ("FP", "FN")).collect()
    assert sorted((r.user_id, r.seq, r.txn_id) for r in one) == sorted((r.user_id, r.seq, r.txn_id) for r in many)
