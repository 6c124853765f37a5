"""Writers: CSV exports that read back unchanged, and Parquet tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options used for writing and reading exports. RFC 4180 quoting (a quote inside a
# field is doubled), no trimming of spaces or tabs, microsecond timestamps, and \N for
# NULL so that an empty string and a missing value stay different. A text that could be
# taken for it, backslashes and an N, is written with one more backslash.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}

# A text may hold line breaks, so a file is read by one task: long exports get several files.
ROWS_PER_FILE = 250_000

CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}


def _texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.withColumns({c: change(F.col(f"`{c}`")) for c, kind in df.dtypes if kind == "string"})


def _shield(text: Column) -> Column:
    return F.when(text.rlike(r"^\\+N\z"), F.concat(F.lit("\\"), text)).otherwise(text)


def _unshield(text: Column) -> Column:
    return F.when(text.rlike(r"^\\{2,}N\z"), F.substr(text, F.lit(2))).otherwise(text)


def export_csv(df: DataFrame, path: str, partition_by: Sequence[str] = (), single_file: bool = False) -> bool:
    """Write the whole frame as CSV part files with a header; nothing for an empty frame.

    Fails when ``path`` already exists. With partition_by, each value gets its own
    sub-folder (``col=value``). single_file writes one part file through one task, for
    small results such as one user's history. Returns whether anything was written.
    """
    if df.isEmpty():
        return False
    if single_file:
        df = df.coalesce(1)
    writer = _texts(df, _shield).write.mode("errorifexists").options(**CSV_OPTIONS)
    writer = writer.option("maxRecordsPerFile", 0 if single_file else ROWS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return True


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with the schema it was written with."""
    return _texts(spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path), _unshield)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write a Parquet table and return it read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def empty_like(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty frame with the given schema."""
    return spark.createDataFrame([], schema)
