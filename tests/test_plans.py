"""Physical plans: no Python in jobs but one that draws random numbers, filters and column pruning reach the scan, and
no single-task step over unaggregated rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from score_audit.operators import lookups
from score_audit.operators.entities import entity_rows
from score_audit.operators.outcomes import classify_outcomes
from score_audit.plans import catalog
from score_audit.roles import DEFAULT_ROLES
from score_audit.sources.tables import read_payments
from tests.helpers import GOLDEN_ROLES, golden

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(catalog.BATCH_JOBS) - {"recall_precision_margins"}))
def test_no_python_in_job_plans(spark, data_root, name):
    plan = _plan(catalog.BATCH_JOBS[name](spark, f"{data_root}/sf0.001"))
    assert not any(op in plan for op in PYTHON_OPERATORS), plan


def test_single_user_filter_reaches_the_scan(spark, data_root):
    payments = read_payments(spark, f"{data_root}/sf0.001")
    plan = _plan(entity_rows(classify_outcomes(payments), DEFAULT_ROLES, "500017"))
    assert "EqualTo(user_id,500017)" in plan.split("PushedFilters: ")[1].split("]")[0]
    long_ids = payments.withColumn("user_id", payments.user_id.cast("long"))
    assert "isnotnull" in _plan(entity_rows(long_ids, DEFAULT_ROLES, "500017")).lower()


def test_counts_read_only_label_and_score(spark, data_root):
    plan = _plan(catalog.BATCH_JOBS["outcome_counts"](spark, f"{data_root}/sf0.001"))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert schema == "struct<label:int,probability:double>"


def test_curve_window_runs_over_buckets_not_rows(spark, data_root):
    plan = _plan(catalog.BATCH_JOBS["pr_curve"](spark, f"{data_root}/sf0.001"))
    # The only single-partition exchange sits above the bucket aggregation.
    below_single = plan.split("Exchange SinglePartition")[1]
    assert "HashAggregate" in below_single.split("FileScan")[0]


def _single_partition_inputs(plan: str) -> list[str]:
    """For every single-partition exchange, the plan text from it to the first scan below."""
    pieces = plan.split("Exchange SinglePartition")[1:]
    return [p.split("Scan")[0] for p in pieces]


@pytest.mark.parametrize("name", sorted(catalog.BATCH_JOBS))
def test_single_partition_steps_only_see_aggregated_rows(spark, data_root, name):
    df = catalog.BATCH_JOBS[name](spark, f"{data_root}/sf0.001")
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    for below in _single_partition_inputs(plan):
        assert any(op in below for op in ("Aggregate", "TakeOrderedAndProject", "Limit")), below


def _much_requested(spark):
    # Made up for the tests: one user with all payments within an hour, and 200 requests for it.
    start = dt.datetime(2024, 1, 1, 9)
    payments = golden(spark, [(i, "u", start + dt.timedelta(seconds=i), 1.0, 0, 0.1) for i in range(1000)])
    requests = spark.range(0, 200, 1, 1).selectExpr("id AS request_id", "'u' AS user_id", "'ALL' AS outcome", "0.5D AS threshold")
    return requests, payments


@pytest.mark.parametrize("answer, per_request", [(lookups.lookup_history_review, 1000), (lookups.lookup_history_segments, 999)])
def test_one_much_requested_history_spreads_over_tasks(spark, answer, per_request):
    requests, payments = _much_requested(spark)
    tasks = answer(requests, payments, GOLDEN_ROLES).groupBy(F.spark_partition_id()).agg(F.count("seq").alias("n"), F.max("seq").alias("last")).collect()
    assert sum(t.n for t in tasks) == 200 * per_request and max(t.last for t in tasks) == per_request
    assert max(t.n for t in tasks) < 200 * per_request / 2


def test_rows_by_request_come_in_few_long_stretches(spark):
    requests, payments = _much_requested(spark)
    review = lookups.lookup_history_review(requests, payments, GOLDEN_ROLES, by_request=True)
    stretches = review.groupBy(F.spark_partition_id().alias("task"), "request_id").agg(F.count("seq").alias("n")).collect()
    tasks = {task: sum(s.n for s in stretches if s.task == task) for task in {s.task for s in stretches}}
    assert sum(tasks.values()) == 200 * 1000 and max(tasks.values()) < 200 * 1000 / 2
    assert len(stretches) < 2 * 200
