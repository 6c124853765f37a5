"""How the scores of frauds and of normal payments move from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from score_audit.functions.outcomes import scorable
from score_audit.roles import DEFAULT_ROLES, Roles

# Size of a quantile sketch: ranks are off by about 0.001, in about 100 kB.
SKETCH_SIZE = 4096
# Distributions are compared by so many quantiles of each.
STEPS = 2000


def score_drift(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Spread of the scores per month and label, and how far it lies from all months'.

    Every task sums up its scores in one quantile sketch per month and label, so one scan
    and a shuffle of sketches are enough. The sketch of all months is merged from those of the months.
    ``shift`` is the largest difference between the two shares of rows at or below a score
    (Kolmogorov-Smirnov distance). Rows without a time, a 0/1 label or a score are left out.
    """
    label, score, time = F.col(roles.label), F.col(roles.score), F.col(roles.time)
    rows = df.filter(scorable(label, score) & time.isNotNull())
    months = rows.groupBy(F.date_format(time, "yyyy-MM").alias("month"), label.alias("label")).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double(score, F.lit(SKETCH_SIZE)).alias("own")
    )
    labels = months.groupBy("label").agg(F.kll_merge_agg_double("own", F.lit(SKETCH_SIZE)).alias("every"))
    both = months.join(F.broadcast(labels), "label")

    # The share of rows at or below a score is the share of these quantiles there.
    steps = F.array(*[F.lit(i / STEPS) for i in range(1, STEPS + 1)])
    quantiles = lambda sketch, step: F.transform(F.kll_sketch_get_quantile_double(sketch, steps), lambda x: F.struct(x.alias("_sa_at"), F.lit(step / STEPS).alias("_sa_step")))
    spread = [F.kll_sketch_get_quantile_double("own", F.lit(q / 100)).alias(f"p{q}") for q in (10, 50, 90)]
    keys = ["month", "label", "n", "p10", "p50", "p90"]
    points = both.select("month", "label", "n", *spread, F.concat(quantiles("own", 1), quantiles("every", -1)).alias("_sa_points")).select(*keys, F.inline("_sa_points"))
    # Equal scores are peers, so all their steps count at once.
    gap = F.abs(F.sum("_sa_step").over(Window.partitionBy("month", "label").orderBy("_sa_at")))
    shift = F.least(F.max(F.round("_sa_gap", 9)), F.lit(1.0)).alias("shift")
    return points.withColumn("_sa_gap", gap).groupBy(*keys).agg(shift)
