"""Error margins of recall and precision, from redrawing users.

A user's payments are alike, so rows must not be redrawn one by one. Each redraw counts all
rows of a user k times, k drawn from the Poisson distribution with mean 1.

Users with the same counts in every threshold bin add the same amount each time they are
drawn, and m such users are drawn a Poisson number of times with mean m in all. So users are
first combined by their counts, and one number is drawn for each such profile instead of
one for each user. The many users with few payments make up few profiles.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from score_audit.functions.buckets import sorted_thresholds, threshold_bin
from score_audit.functions.outcomes import scorable
from score_audit.functions.ratios import with_recall_precision
from score_audit.operators.sweeps import BIN, counts_from_bins, sweep_from_bins
from score_audit.roles import Roles
from score_audit.sources.storage import materialize

# With 4,000 redraws the share of redraws beyond a margin is 2.5% give or take 0.25%.
REDRAWS = 4000


def _profiles(per_user: DataFrame, user: str) -> DataFrame:
    """How many users have each combination of counts. Rows without a user are one user each."""
    cell = lambda pos, neg: F.struct(F.col(BIN).alias("bin"), F.lit(pos).cast("long").alias("pos"), F.lit(neg).cast("long").alias("neg"))
    known = (
        per_user.filter(F.col(user).isNotNull())
        .groupBy(user)
        .agg(F.sort_array(F.collect_list(F.struct(F.col(BIN).alias("bin"), "pos", "neg"))).alias("cells"))
        .groupBy("cells")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    alone = per_user.filter(F.col(user).isNull()).select(
        F.inline(F.array(F.struct(F.array(cell(1, 0)).alias("cells"), F.col("pos").alias("users")), F.struct(F.array(cell(0, 1)).alias("cells"), F.col("neg").alias("users"))))
    )
    return known.unionByName(alone).groupBy("cells").agg(F.sum("users").alias("users")).filter("users > 0")


def _redraw(profiles: DataFrame, n_bins: int, redraws: int) -> DataFrame:
    """Positives and negatives per redraw and bin. Each profile seeds its own draws, so the
    result does not depend on which task has it."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_bins, 2, redraws), np.int64)
        for batch in batches:
            cells = batch["cells"]
            ends = cells.offsets.to_numpy() - cells.offsets[0].as_py()
            bins, pos, neg = (c.to_numpy() for c in cells.flatten().flatten())
            for i, (seed, users) in enumerate(zip(batch["seed"].to_numpy().view(np.uint64), batch["users"].to_numpy(), strict=True)):
                times = np.random.default_rng(int(seed)).poisson(users, redraws)
                for j in range(ends[i], ends[i + 1]):
                    sums[bins[j], 0] += pos[j] * times
                    sums[bins[j], 1] += neg[j] * times
        if sums.any():
            at = np.indices((n_bins, redraws), np.int32).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (at[1], at[0], sums[:, 0].ravel(), sums[:, 1].ravel())], ["redraw", BIN, "pos", "neg"])

    # Drawing is much work for few bytes, so it is spread over more tasks than their size asks for.
    tasks = int(profiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    seeded = profiles.select("cells", "users", F.xxhash64("cells").alias("seed")).repartition(tasks, "seed")
    drawn = seeded.mapInArrow(draw, f"redraw int, {BIN} int, pos bigint, neg bigint")
    return drawn.groupBy("redraw", BIN).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))


def recall_precision_margins(df: DataFrame, roles: Roles, thresholds: Sequence[float], redraws: int = REDRAWS) -> DataFrame:
    """Exact recall and precision at every threshold, with the range of 95% of redraws.

    Payments are read once. A rerun gives the same margins. Without scorable rows every
    value is 0.
    """
    ts = sorted_thresholds(thresholds)
    label, score = F.col(roles.label), F.col(roles.score)
    counted = df.filter(scorable(label, score)).groupBy(roles.entity, threshold_bin(score, ts).alias(BIN))
    per_user = materialize(counted.agg(F.count_if(label == 1).alias("pos"), F.count_if(label == 0).alias("neg")), "user_bins")

    exact = sweep_from_bins(per_user.groupBy(BIN).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")), ts)
    redrawn = with_recall_precision(counts_from_bins(_redraw(_profiles(per_user, roles.entity), len(ts) + 1, redraws), ts, ["redraw"]))
    margin = lambda c, share: F.percentile(c, F.lit(share))
    margins = redrawn.groupBy("threshold").agg(
        *[margin(c, share).alias(f"{c}_{end}") for c in ("recall", "precision") for end, share in (("low", 0.025), ("high", 0.975))]
    )
    columns = [x for c in ("recall", "precision") for x in (F.col(c), *[F.coalesce(f"{c}_{end}", F.lit(0.0)).alias(f"{c}_{end}") for end in ("low", "high")])]
    return exact.join(margins, "threshold", "left").select("threshold", *columns)
