"""Exactly-once outputs of streaming jobs.

Appending jobs use Spark's file sink, which records committed files in the query's
checkpoint. Aggregating jobs write from ``foreachBatch``: a small complete result
replaces its table each batch, and a large keyed result appends each batch's changed
rows under ``batch_id=<n>``; a batch that is re-run after a failure rewrites only its
own folder, so nothing is counted twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from score_audit.sources.storage import materialize


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def append_files(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append every row to Parquet files at ``path``; restart resumes from the checkpoint."""
    return (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def replace_each_batch(
    stream: DataFrame, path: str, checkpoint: str, finish: Callable[[DataFrame], DataFrame] = lambda df: df
) -> StreamingQuery:
    """Keep ``path`` equal to ``finish`` of the complete aggregate after every batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # Written first: every partition of a stream's state must be read, and only once, but
        # ``finish`` may join the batch with a table that has no rows for some of them.
        finish(materialize(batch, "totals")).write.mode("overwrite").parquet(path)

    return (
        stream.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# Every so many batches all keys are written, not only those that changed.
SNAPSHOT_EVERY = 10


def append_versions(stream: DataFrame, path: str, checkpoint: str, keys: Sequence[str], snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Write each batch's updated rows under ``path/batch_id=<n>``.

    Every ``snapshot_every``-th batch also carries over the newest row of all other keys, so
    readers never need more than the batches since then, however long the stream has run.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        snapshot = batch_id % snapshot_every == snapshot_every - 1
        if snapshot and batch_id:
            # Written first: a stream's batch must not be computed twice.
            batch = materialize(batch, "changed_rows")
            earlier = latest_versions(batch.sparkSession, path, keys, batch.columns, before=batch_id)
            batch = batch.unionByName(earlier.join(batch.select(*keys), list(keys), "left_anti"))
        batch.withColumn("snapshot", F.lit(snapshot)).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def latest_versions(spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str], before: int | None = None) -> DataFrame:
    """The newest version of every key among those that ``append_versions`` wrote, or wrote
    ``before`` a batch. Reads the last snapshot and what follows it."""
    versions = spark.read.parquet(path)
    if before is not None:
        versions = versions.filter(F.col("batch_id") < before)
    last = versions.filter("snapshot").agg(F.max("batch_id")).first()[0]
    if last is not None:
        versions = versions.filter(F.col("batch_id") >= last)
    newest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return versions.withColumn("_sa_v", F.row_number().over(newest)).filter(F.col("_sa_v") == 1).select(*columns)
