"""Shops before fraud, alarm cases, error slices and the backtest on hand-worked payments.

All payments here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from score_audit.operators.backtest import threshold_backtest
from score_audit.operators.episodes import alarm_cases
from score_audit.operators.outcomes import classify_outcomes
from score_audit.operators.shops import shops_before_fraud
from score_audit.operators.slices import error_slices
from tests.helpers import golden


def at(day: int, hour: int = 0, month: int = 1) -> dt.datetime:
    return dt.datetime(2024, month, day, hour)


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_shops_before_fraud(spark):
    # The shop is the price. User 1 is a victim from day 5; the payment at 30.0 comes too late.
    rows = [
        (1, "1", at(1), 10.0, 0, 0.1), (1, "1", at(1), 10.0, 0, 0.1), (2, "1", at(3), 20.0, 0, 0.1), (3, "1", at(5), 10.0, 1, 0.1),
        (4, "1", at(5), 30.0, 0, 0.1), (5, "2", at(2), 10.0, 0, 0.1), (6, None, at(2), 10.0, 0, 0.1), (7, "3", at(2), 40.0, 1, 0.1),
    ]
    for most in (1_000_000, 0):
        got = rows_of(shops_before_fraud(golden(spark, rows), shop="price", max_broadcast_keys=most))
        assert got == [(10.0, 2, 1, 0.5, 0, 4.0), (20.0, 1, 1, 1.0, 1, 2.0), (30.0, 1, 0, 0.0, 0, None)]


def test_a_late_alarm_joins_two_cases(spark):
    rows = [(1, "1", at(1), 1.0, 0, 0.9), (2, "1", at(8), 1.0, 1, 0.9), (2, "1", at(8), 1.0, 1, 0.9), (4, "2", at(1), 1.0, None, 0.9)]
    apart = rows_of(alarm_cases(golden(spark, rows)))
    assert apart == [("1", at(1), at(1), 1, 0, True), ("1", at(8), at(8), 1, 1, False), ("2", at(1), at(1), 1, 0, True)]
    joined = rows_of(alarm_cases(golden(spark, [*rows, (3, "1", at(4, 1), 1.0, 0, 0.9)])))
    assert joined == [("1", at(1), at(8), 3, 1, False), ("2", at(1), at(1), 1, 0, True)]


def test_slices_need_more_errors_than_without_each_condition(spark):
    # All misses are on day 1, at any price: the price adds nothing, so only the day is named.
    rows = [(i, str(i), at(1 + i % 2), float(i // 2 % 2), 1, 0.1 if i % 2 == 0 else 0.9) for i in range(200)]
    found = error_slices(classify_outcomes(golden(spark, rows)), {"day": F.dayofmonth("use_dt"), "price": F.col("price")})
    assert rows_of(found) == [("FN", 1, None, 100, 100, 1.0)]
    assert rows_of(error_slices(classify_outcomes(golden(spark, [])), {"price": F.col("price")})) == []


def test_backtest_uses_earlier_months_only(spark):
    scores = [0.05, *[0.5 + i / 100 for i in range(9)]]
    past = [(i, "1", at(1), 1.0, 1, s) for i, s in enumerate(scores)] + [(10, "1", at(2), 1.0, 0, 0.6), (11, "1", None, 1.0, 1, 0.01)]
    own = [(20, "1", at(1, month=3), 1.0, 1, 0.49), (21, "1", at(1, month=3), 1.0, 0, 0.5), (22, "1", at(1, month=3), 1.0, 1, 0.5)]
    assert rows_of(threshold_backtest(golden(spark, past + own))) == [("2024-03", 0.5, 0.9, 0.9, 1, 1, 0, 1, 0.5, 0.5)]
    assert rows_of(threshold_backtest(golden(spark, []))) == []
