"""Declared schemas of the input tables and readers that check them before reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAYMENTS_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("shop_id", T.StringType()),
        T.StructField("use_dt", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("pay_method", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("probability", T.DoubleType()),
        T.StructField("ingest_ts", T.TimestampNTZType()),
    ]
)

COHORT_PAYMENTS_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("cohort", T.StringType()),
        T.StructField("use_dt", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("shop_id", T.StringType()),
        T.StructField("pay_method", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("probability", T.DoubleType()),
        T.StructField("label", T.IntegerType()),
    ]
)

USER_LOOKUPS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("analyst", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

COHORT_SPECS_SCHEMA = T.StructType(
    [
        T.StructField("spec_id", T.LongType()),
        T.StructField("cohort_name", T.StringType()),
        T.StructField("num_entries", T.LongType()),
        T.StructField("user_id_min", T.LongType()),
        T.StructField("user_id_max", T.LongType()),
        T.StructField("shop_id_min", T.LongType()),
        T.StructField("shop_id_max", T.LongType()),
        T.StructField("date_start", T.TimestampNTZType()),
        T.StructField("date_end", T.TimestampNTZType()),
        T.StructField("payment_methods", T.ArrayType(T.StringType())),
        T.StructField("fraud_fraction", T.DoubleType()),
        T.StructField("stream_key", T.LongType()),
    ]
)

THRESHOLD_GRID_SCHEMA = T.StructType(
    [
        T.StructField("grid_name", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("threshold_text", T.StringType()),
    ]
)

SCHEMAS = {
    "payments": PAYMENTS_SCHEMA,
    "cohort_payments": COHORT_PAYMENTS_SCHEMA,
    "user_lookups": USER_LOOKUPS_SCHEMA,
    "cohort_specs": COHORT_SPECS_SCHEMA,
    "threshold_grid": THRESHOLD_GRID_SCHEMA,
}


class SchemaError(ValueError):
    """A table or a bound column does not have the shape an analysis needs."""


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table stored as ``<name>.parquet`` inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, table: str) -> None:
    """Fail unless every declared column is present, by exact name, with its declared type."""
    by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in by_name:
            problems.append(f"missing column {field.name}")
        elif by_name[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {by_name[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaError(f"{table}: " + "; ".join(problems))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema.

    The stored schema is checked first (a footer read), so a missing or retyped column
    fails here instead of silently turning into NULLs.
    """
    declared = SCHEMAS[name]
    path = table_path(tables_dir, name)
    check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def read_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored payments: one row per delivery, with label, score and arrival time."""
    return read_table(spark, tables_dir, "payments")


def read_cohort_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The separately exported review cohort, with its time still as text."""
    return read_table(spark, tables_dir, "cohort_payments")


def read_user_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysts' requests to review one user's history."""
    return read_table(spark, tables_dir, "user_lookups")


def read_cohort_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parameters of synthetic cohorts, one row per cohort."""
    return read_table(spark, tables_dir, "cohort_specs")


def read_threshold_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named grids of thresholds."""
    return read_table(spark, tables_dir, "threshold_grid")


def grid_thresholds(grid: DataFrame, grid_name: str) -> list[float]:
    """The thresholds of one named grid as a sorted parameter list.

    A grid is a query parameter, like a single threshold: its distinct values are brought
    to the driver, however many the caller asks for. It does not grow with the payments.
    """
    rows = grid.filter(grid.grid_name == grid_name).select("threshold").distinct().collect()
    values = [r.threshold for r in rows]
    if any(v is None or v != v for v in values):
        raise ValueError(f"grid {grid_name!r} holds a NULL or NaN threshold")
    return sorted(values)
