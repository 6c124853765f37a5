"""CSV exports read back unchanged; nothing is written for empty input; targets must be new."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from score_audit.plans import batch
from score_audit.sources.sinks import export_csv, read_csv_export
from tests.compare import normalized

SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("n", T.IntegerType()),
    ]
)

# Awkward text values made up for the tests: quotes, separators, padding, line breaks.
ROWS = [
    (1, 'say "hi", then go', 1.5, dt.datetime(2024, 6, 1, 12, 34, 56, 123456), 1),
    (2, "  padded\t", float("nan"), None, None),
    (3, "", -0.0, dt.datetime(2024, 6, 1), 0),
    (4, None, None, dt.datetime(1999, 12, 31, 23, 59, 59, 999999), 2),
    (5, "line one\nline two", 1e300, dt.datetime(2024, 1, 1, 0, 0, 0, 1), -3),
    (6, "x" * 5000, 0.1 + 0.2, dt.datetime(2024, 2, 29, 1, 2, 3), 7),
]


def test_round_trip_keeps_every_value(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = f"{scratch}/out"
    assert export_csv(df, path)
    back = read_csv_export(spark, path, SCHEMA)
    assert normalized(back.collect(), SCHEMA.names) == normalized(df.collect(), SCHEMA.names)
    assert back.filter("text = ''").count() == 1 and back.filter("text IS NULL").count() == 1


def test_empty_input_writes_nothing(spark, scratch):
    path = f"{scratch}/empty"
    assert not export_csv(spark.createDataFrame([], SCHEMA), path)
    assert not os.path.exists(path)


def test_existing_target_fails(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = f"{scratch}/twice"
    export_csv(df, path)
    with pytest.raises(Exception, match="already exists"):
        export_csv(df, path)


def test_header_line_names_the_columns(spark, scratch):
    path = f"{scratch}/header"
    export_csv(spark.createDataFrame(ROWS[:1], SCHEMA), path)
    part = [f for f in os.listdir(path) if f.startswith("part-")][0]
    with open(f"{path}/{part}") as fh:
        assert fh.readline().strip() == "id,text,x,ts,n"


def test_payments_export_round_trips(spark, data_root, scratch):
    tables_dir = f"{data_root}/odd"
    back = batch.export_csv(spark, tables_dir, out_dir=f"{scratch}/pay")
    original = spark.read.parquet(f"{tables_dir}/payments.parquet")
    assert normalized(back.collect(), back.columns) == normalized(original.collect(), original.columns)


def test_lookup_export_writes_one_folder_per_request(spark, data_root, scratch):
    tables_dir = f"{data_root}/sf0.01"
    counts = {r.request_id: r.n_rows for r in batch.lookup_history_csv_export(spark, tables_dir, out_dir=f"{scratch}/lk").collect()}
    folders = [d for d in os.listdir(f"{scratch}/lk/histories") if d.startswith("request_id=")]
    assert sorted(int(d.split("=")[1]) for d in folders) == sorted(counts)
    review = batch.lookup_history_review(spark, tables_dir)
    expected = {r.request_id: r["count"] for r in review.groupBy("request_id").count().collect()}
    assert counts == expected


def test_lookup_export_holds_the_reviewed_rows_and_nothing_else(spark, data_root, scratch):
    tables_dir, out = f"{data_root}/sf0.01", f"{scratch}/once"
    batch.lookup_history_csv_export(spark, tables_dir, out_dir=out)
    assert os.listdir(out) == ["histories"]
    review = batch.lookup_history_review(spark, tables_dir)
    back = read_csv_export(spark, f"{out}/histories", review.schema).select(*review.columns)
    assert normalized(back.collect(), review.columns) == normalized(review.collect(), review.columns)


def test_long_exports_are_cut_into_files(spark, scratch, monkeypatch):
    monkeypatch.setattr("score_audit.sources.sinks.ROWS_PER_FILE", 2, raising=False)
    df = spark.createDataFrame(ROWS, SCHEMA).coalesce(1)
    path = f"{scratch}/long"
    assert export_csv(df, path)
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 3
    assert normalized(read_csv_export(spark, path, SCHEMA).collect(), SCHEMA.names) == normalized(df.collect(), SCHEMA.names)


def test_single_file_export(spark, scratch):
    path = f"{scratch}/one"
    assert export_csv(spark.createDataFrame(ROWS, SCHEMA).repartition(3), path, single_file=True)
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 1
    assert read_csv_export(spark, path, SCHEMA).count() == len(ROWS)
