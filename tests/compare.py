"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("payments", "cohort_payments", "user_lookups", "cohort_specs", "threshold_grid")


def duckdb_result(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, (dt.datetime, dt.date)):
        return ("t", v.isoformat())
    if hasattr(v, "as_integer_ratio"):
        return ("f", float(f"{float(v):.9g}"))
    return ("s", str(v))


def normalized(rows, cols) -> list[tuple]:
    out = [tuple(_norm(r[c] if isinstance(c, int) else r[c]) for c in range(len(cols))) for r in rows]
    return sorted(out)


def assert_same_rows(spark_df, tables_dir: str, sql: str) -> None:
    sql_cols, sql_rows = duckdb_result(tables_dir, sql)
    assert spark_df.columns == sql_cols, (spark_df.columns, sql_cols)
    got = normalized([tuple(r) for r in spark_df.collect()], sql_cols)
    want = normalized(sql_rows, sql_cols)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:5]
