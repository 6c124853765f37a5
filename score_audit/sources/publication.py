"""Output tables that appear together.

A job that writes several tables writes them to a new folder, where nobody looks yet, and
then names that folder in one small file. Readers follow the latest name. So they see all
tables of one run or all of another, never a mix, and a run that fails changes nothing.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Publication:
    """One run's tables under the folder ``out``."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark, self.out = spark, out
        # Names sort by time.
        self.version = f"{time.time_ns():020d}-{uuid.uuid4().hex}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and return it read back; others see it after ``publish``."""
        path = f"{self.out}/versions/{self.version}/{name}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def publish(self) -> None:
        named = self.spark.range(1, numPartitions=1).select(F.lit(self.version).alias("version"))
        named.write.mode("append").parquet(f"{self.out}/published")


def read_published(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A table of the latest published run."""
    version = spark.read.parquet(f"{out}/published").agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{out}/versions/{version}/{name}")
