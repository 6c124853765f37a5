"""The skew-safe numbering against a plain single-machine computation."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import functions as F

from score_audit.operators.ordering import global_positions, sequence_over_time, sequence_within
from score_audit.sources.tables import read_payments


def _data(spark, seed, partitions):
    rng = random.Random(seed)
    # One hot group holding about a third of the rows, many small ones, and NULL keys.
    rows = []
    for i in range(600):
        g = "hot" if rng.random() < 0.35 else (None if rng.random() < 0.05 else f"g{rng.randint(1, 40)}")
        rows.append((i, g, rng.randint(0, 50), rng.randint(0, 1)))
    return spark.createDataFrame(rows, "id long, g string, t int, v int").repartition(partitions), rows


def _expected(rows):
    df = pd.DataFrame(rows, columns=["id", "g", "t", "v"])
    df["gk"] = df["g"].fillna("\0null")
    df = df.sort_values(["gk", "t", "id"])
    df["seq"] = df.groupby("gk").cumcount() + 1
    df["run"] = df.groupby("gk")["v"].cumsum()
    df["total"] = df.groupby("gk")["v"].transform("sum")
    df["next_t"] = df.groupby("gk")["t"].shift(-1)
    return {r.id: (r.seq, r.run, r.total, None if pd.isna(r.next_t) else int(r.next_t)) for r in df.itertuples()}


def test_sequence_within_groups_matches_plain_computation(spark):
    for seed, partitions in ((1, 1), (2, 5), (3, 13)):
        df, rows = _data(spark, seed, partitions)
        out = sequence_within(
            df, ["g"], [F.col("t"), F.col("id")], running={"run": F.col("v")}, group_totals={"total": F.col("v")}, next_cols=["t"]
        )
        got = {r.id: (r.seq, r.run, r.total, r.next_t) for r in out.collect()}
        assert got == _expected(rows)


def test_numbers_over_time_match_plain_computation(spark):
    df, rows = _data(spark, 5, 7)
    # Times half an hour apart; rows of t = 50 have none and come last, as 50 does.
    df = df.withColumn("at", F.expr("if(t < 50, timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, 0, 30 * t), NULL)"))
    out = sequence_over_time(df, "g", "at", [F.col("at").asc_nulls_last(), F.col("id")], next_cols=["t"])
    expected = {i: (seq, after) for i, (seq, _, _, after) in _expected(rows).items()}
    assert {r.id: (r.seq, r.next_t) for r in out.collect()} == {r[0]: expected[r[0]] for r in rows if r[1] is not None}


def test_histories_shuffle_whole_rows_once(spark, data_root):
    df = sequence_over_time(read_payments(spark, f"{data_root}/sf0.001"), "user_id", "use_dt", [F.col("use_dt").asc_nulls_last(), F.col("txn_id")])
    plan = df._jdf.queryExecution().executedPlan().toString()
    exchanges = plan.split("Exchange hashpartitioning")[1:]
    # All others carry counts per user and hour.
    assert sum("pay_method" in below for below in exchanges) == 1 and "rangepartitioning" not in plan


def test_global_positions_are_one_to_n_in_order(spark):
    df, rows = _data(spark, 4, 6)
    out = global_positions(df, [F.col("t").desc(), F.col("id")], pos_col="pos").collect()
    expected = [r[0] for r in sorted(rows, key=lambda r: (-r[2], r[0]))]
    assert [r.id for r in sorted(out, key=lambda r: r.pos)] == expected
    assert sorted(r.pos for r in out) == list(range(1, len(rows) + 1))
