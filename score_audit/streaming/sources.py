"""Reading a table as a stream of arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from score_audit.sources.tables import SCHEMAS, check_schema, table_path


def read_table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table's files with its declared schema, in the order files arrive.

    A table stored as a folder is watched for new files. A table stored as one file is
    read by watching its folder for that file name only.
    """
    declared = SCHEMAS[name]
    path = table_path(tables_dir, name)
    batch = spark.read.parquet(path)
    check_schema(batch.schema, declared, name)
    files = batch.inputFiles()
    base = path.rstrip("/").rsplit("/", 1)
    reader = spark.readStream.schema(declared)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + base[-1]):
        return reader.option("pathGlobFilter", base[-1]).parquet(base[0])
    return reader.parquet(path)


def read_payment_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Scored payments as they arrive."""
    return read_table_stream(spark, tables_dir, "payments", max_files_per_trigger)
