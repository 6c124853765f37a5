"""Recalibrated scores: the fraud probability that each score has really stood for.

The calibration is the isotonic regression of the labels on the scores: values never fall as
scores rise, and no other such values are closer to the labels. Scores whose fraud rates fall
are pooled. Each task pools its own range of scores; pooling what is left gives the same result
as pooling all at once, and is little: neighbours left have rising rates, and n rows allow
fewer than n^(2/3) different ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from score_audit.functions.buckets import threshold_bin
from score_audit.functions.outcomes import scorable, score_missing
from score_audit.roles import DEFAULT_ROLES, Roles
from score_audit.sources.storage import materialize

# So many steps are looked up in generated code; with more, each stands for a few neighbours.
MAX_LOOKUP = 10_000


def _pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join neighbours, in order of score, until their fraud rates rise."""
    blocks: list[tuple[float, int, int]] = []
    for batch in batches:
        for score, frauds, n in zip(*(batch[c].to_pylist() for c in ("score", "frauds", "n")), strict=True):
            while blocks and blocks[-1][1] * n >= frauds * blocks[-1][2]:
                score, more, rows = blocks.pop()
                frauds, n = frauds + more, n + rows
            blocks.append((score, frauds, n))
    if blocks:
        kinds = (pa.float64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*blocks, strict=True), kinds, strict=True)], ["score", "frauds", "n"])


def fit_calibration(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """The calibration as steps: each ``value`` holds from its ``score`` up to the next one.

    Learned from rows with a 0/1 label and a score; without any it is empty.
    """
    label, score = F.col(roles.label), F.col(roles.score)
    schema = "score double, frauds bigint, n bigint"
    scores = df.filter(scorable(label, score)).groupBy(score.alias("score")).agg(F.count_if(label == 1).alias("frauds"), F.count(F.lit(1)).alias("n"))
    pooled = materialize(scores.orderBy("score").mapInArrow(_pool, schema), "pooled_scores")
    steps = pooled.repartition(1).sortWithinPartitions("score").mapInArrow(_pool, schema)
    return steps.select("score", (F.col("frauds") / F.col("n")).alias("value"))


def recalibrate(df: DataFrame, calibration: DataFrame, roles: Roles = DEFAULT_ROLES, name: str = "calibrated_probability", max_lookup: int = MAX_LOOKUP) -> DataFrame:
    """Every row with the value of its score; scores below the first step take its value.

    At most ``max_lookup`` scores go to the driver as parameters. NULL and NaN scores give
    NULL, as do all if the calibration is empty.
    """
    per_group = -(-calibration.count() // max_lookup)
    if not per_group:
        return df.withColumn(name, F.lit(None).cast("double"))
    placed = calibration.repartition(1).sortWithinPartitions("score").withColumn("_sa_group", F.floor(F.monotonically_increasing_id() / per_group))
    groups = materialize(placed.groupBy("_sa_group").agg(F.sort_array(F.collect_list(F.struct("score", "value"))).alias("_sa_steps")), "calibration_steps")
    firsts = sorted(row[0] for row in groups.select(F.col("_sa_steps")[0]["score"]).collect())

    score = F.greatest(F.col(roles.score), F.lit(firsts[0]))
    group = F.when(~score_missing(F.col(roles.score)), threshold_bin(score, firsts) - 1).cast("long")
    found = df.withColumn("_sa_group", group).join(groups, "_sa_group", "left")
    reached = F.filter("_sa_steps", lambda s: s["score"] <= score)
    return found.withColumn(name, F.try_element_at(reached, F.lit(-1))["value"]).select(*df.columns, name)
