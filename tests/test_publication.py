"""Tables of one run appear together."""

from __future__ import annotations

import pytest

from score_audit.plans.batch import review_dataset_build
from score_audit.sources.publication import Publication, read_published


def test_readers_see_whole_runs_only(spark, scratch):
    for n in (3, 5):
        tables = Publication(spark, scratch)
        assert tables.write("a", spark.range(n)).count() == n
        tables.write("b", spark.range(n))
        tables.publish()
    # This run fails before it publishes.
    failed = Publication(spark, scratch)
    failed.write("a", spark.range(9))
    with pytest.raises(Exception):
        failed.write("b", spark.range(1).selectExpr("raise_error('made up for the test')"))
    assert [read_published(spark, scratch, name).count() for name in "ab"] == [5, 5]


def test_review_data_is_replaced_by_a_rerun(spark, data_root, scratch):
    runs = [review_dataset_build(spark, f"{data_root}/odd", scratch).count() for _ in range(2)]
    read = lambda name: read_published(spark, scratch, name)
    assert runs[0] == runs[1] == read("histories").count()
    assert read("quarantine").count() > 0 and read("quarantine").where("reason = 'valid' OR reason IS NULL").count() == 0
    report = {r.item: r.value for r in read("confusion_report").collect()}
    classified = read("classified")
    assert [int(report[k]) for k in ("TP", "FP", "TN", "FN")] == [classified.where(f"classification_type = '{k}'").count() for k in ("TP", "FP", "TN", "FN")]
    listed = {(r.classification_type, r.user_id) for r in read("error_users").collect()}
    errors = classified.where("classification_type IN ('FP', 'FN') AND user_id IS NOT NULL").select("classification_type", "user_id")
    assert listed == {tuple(r) for r in errors.distinct().collect()}
