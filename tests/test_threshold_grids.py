"""Long threshold grids give what short ones give."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from score_audit.functions.buckets import MAX_TREE_THRESHOLDS, threshold_bin
from score_audit.operators import sweeps
from score_audit.sources.tables import grid_thresholds
from tests.helpers import GOLDEN_ROLES, golden

LONG = [i / 20_000 for i in range(20_001)]
SHORT = [0.0, 0.1, 0.2, 0.4, 0.5, 0.7, 0.9, 1.0]


def test_long_grid_bins_match_counting(spark):
    scores = [-1.0, 0.0, 0.00005, 0.1, 0.49999, 0.5, 1.0, 7.0]
    assert len(LONG) > MAX_TREE_THRESHOLDS
    got = spark.createDataFrame([(s,) for s in scores], "s double").select("s", threshold_bin(F.col("s"), LONG).alias("b")).collect()
    assert {r.s: r.b for r in got} == {s: sum(s >= t for t in LONG) for s in scores}


@pytest.mark.parametrize("sweep", [sweeps.threshold_sweep, sweeps.error_entities_sweep, sweeps.approx_error_user_counts, sweeps.error_histories_at_thresholds])
def test_long_grid_agrees_with_short_grid(spark, sweep):
    rows = golden(spark)
    short = sweep(rows, GOLDEN_ROLES, SHORT).collect()
    long = sweep(rows, GOLDEN_ROLES, LONG).filter(F.col("threshold").isin(SHORT)).collect()
    assert short and sorted(map(str, long)) == sorted(map(str, short))


def test_long_grid_keeps_every_threshold(spark):
    got = sweeps.threshold_sweep(golden(spark), GOLDEN_ROLES, LONG).agg(F.count("*"), F.min("threshold"), F.max("threshold")).first()
    assert tuple(got) == (20_001, 0.0, 1.0)


def test_grid_of_any_length_is_read(spark):
    grid = spark.range(20_001).select(F.lit("long").alias("grid_name"), (F.col("id") / 20_000).alias("threshold"))
    assert grid_thresholds(grid, "long") == LONG
