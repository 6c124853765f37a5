"""Where jobs keep intermediate and output tables.

Everything goes under the session's checkpoint folder (``spark.checkpoint.dir`` or
``SparkContext.setCheckpointDir``), which on a cluster is shared storage every executor
can reach. Each call gets a fresh sub-folder, so concurrent jobs never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    A cluster should name a shared folder in ``spark.checkpoint.dir``. Without one, files
    go under the session's warehouse folder, which all executors share as well.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir')}/_intermediate").rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job."""
    return f"{checkpoint_root(spark)}/score_audit/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a frame as Parquet to a fresh folder and read it back.

    Cuts the lineage (a lost executor re-reads the files instead of recomputing the
    plan) and fixes values that were computed from partition layout.
    """
    spark = df.sparkSession
    path = job_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
