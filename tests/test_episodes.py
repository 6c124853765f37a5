"""Fraud episodes on hand-worked payments."""

from __future__ import annotations

import datetime as dt

import pytest

from score_audit.operators.episodes import fraud_episodes
from score_audit.operators.outcomes import classify_outcomes
from tests.helpers import golden


def at(day: int, hour: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, 0, second)


# Payments made up for the test. User 7: four days apart join, one second more does not.
ROWS = [
    (1, "7", at(1, 23), 10.0, 1, 0.2),
    (2, "7", at(5, 23), 20.0, 1, 0.5),
    (3, "7", at(5, 23), None, 1, 0.1),
    (4, "7", at(9, 23, 1), 5.0, 1, float("nan")),
    (5, "7", at(7), 99.0, 0, 0.9),
    (6, "8", at(3), 7.5, 1, 0.4),
    (7, "8", None, 7.5, 1, 0.4),
    (8, None, at(3), 7.5, 1, 0.4),
]


def test_episodes_end_after_the_gap(spark):
    got = sorted(map(tuple, fraud_episodes(classify_outcomes(golden(spark, ROWS))).collect()))
    assert got == [
        ("7", 1, at(1, 23), at(5, 23), 3, 1, 2, at(5, 23), 10.0),
        ("7", 2, at(9, 23, 1), at(9, 23, 1), 1, 0, 0, None, 0.0),
        ("8", 1, at(3), at(3), 1, 0, 1, None, 7.5),
    ]


def test_short_gaps_are_refused(spark):
    with pytest.raises(ValueError):
        fraud_episodes(classify_outcomes(golden(spark)), gap_hours=12)
