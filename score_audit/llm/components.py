"""Connected components of a link table, by star contraction.

Each round hangs every node on the smallest neighbour it knows, first its larger
neighbours, then its smaller ones, until every component is a star around its smallest
node. Rounds grow with the logarithm of the longest chain. Links stay distributed: each
round is two aggregations and two joins (adaptive execution splits hubs), written to the
checkpoint folder so that a lost executor costs no earlier round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from score_audit.sources.storage import materialize


def _round(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("root"))
    large = both.join(least, "node").where("low > node").select(F.col("low").alias("node"), F.col("root").alias("low")).distinct()
    least = large.groupBy("node").agg(F.min("low").alias("root"))
    moved = large.join(least, "node").where("low != root").select(F.col("low").alias("node"), F.col("root").alias("low"))
    return moved.unionByName(least.select("node", F.col("root").alias("low"))).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node``, ``component`` (its smallest node) for every node but the smallest itself.

    Links of a node with itself, repeated links and links with a NULL end add nothing.
    """
    found = links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("low"))
    found = materialize(found.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("node") != F.col("low"))).distinct(), "links")
    seen = None
    while True:
        # A sum of hashes with the count tells whether a round changed any link.
        state = found.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return found.select("node", F.col("low").alias("component"))
        seen = state
        found = materialize(_round(found), "links")
