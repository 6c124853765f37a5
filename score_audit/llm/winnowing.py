"""Document fingerprints by winnowing.

Every run of ``GRAM`` words is hashed; of each ``WINDOW`` neighbouring hashes the smallest
is kept, the rightmost of equals, with its position. Two texts that share at least
``GRAM + WINDOW - 1`` words in a row are sure to share a fingerprint hash, and its
positions say where. How alike two texts are is the share of hashes they have in common.

Defined cases: NULL and blank texts have an empty fingerprint, and two of them are fully
alike; texts shorter than a run have one hash of all their words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from score_audit.functions.buckets import threshold_bin
from score_audit.llm.text import let, words
from score_audit.sources.storage import materialize

GRAM = 4
WINDOW = 8
LOW = (1 << 32) - 1
BUCKET_BYTES = 8 << 20
NO_ID = -(1 << 63)


def fingerprint(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """Array of selected hashes, each a long: 32 bits of hash above the position, which
    counts down so that the smallest of equal hashes is the rightmost."""

    def place(h: Column, i: Column) -> Column:
        return h.bitwiseAND(F.lit(~LOW)).bitwiseOR(F.lit(LOW) - i)

    def select(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - window)
        smallest = F.transform(starts, lambda i: F.least(*[F.get(hashes, i + k) for k in range(window)]))
        return F.when(F.size(hashes) < window, F.array(F.array_min(hashes))).otherwise(F.array_distinct(smallest))

    def hashed(ws: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(ws) - gram)
        grams = F.transform(starts, lambda i: place(F.xxhash64(*[F.get(ws, i + k) for k in range(gram)]), i))
        short = F.when(F.size(ws) > 0, F.array(place(F.xxhash64(ws), F.lit(0)))).otherwise(F.array().cast("array<bigint>"))
        return F.when(F.size(ws) >= gram, let(grams, select)).otherwise(short)

    return let(words(text), hashed)


def likeness(a: Column, b: Column) -> Column:
    """Share of the distinct hashes of two fingerprints that both have."""
    hashes = lambda f: F.array_distinct(F.transform(f, lambda x: F.shiftright(x, 32)))

    def share(x: Column, y: Column) -> Column:
        both = F.size(F.array_intersect(x, y))
        return F.when((F.size(x) == 0) & (F.size(y) == 0), 1.0).otherwise(both / (F.size(x) + F.size(y) - both))

    return let(hashes(a), lambda x: let(hashes(b), lambda y: share(x, y)))


def fingerprint_text(selected: Column) -> Column:
    """``hash:position`` of every selected hash, in order."""
    shown = F.transform(selected, lambda x: F.concat(F.hex(F.shiftrightunsigned(x, 32)), F.lit(":"), (F.lit(LOW) - x.bitwiseAND(F.lit(LOW))).cast("string")))
    return F.array_join(shown, " ")


def id_bucket(ids: DataFrame, size: int) -> Column:
    """An expression that maps ``_id`` to buckets of neighbouring ids with about
    ``BUCKET_BYTES`` of text each.

    A few quantiles follow the ids' distribution; between them buckets are evenly wide.
    """
    quantiles = ids.agg(F.percentile_approx("_id", [k / 64 for k in range(65)], 10_000)).first()[0] or [0]
    edges = sorted(set(quantiles))
    parts = size // BUCKET_BYTES // max(1, len(edges) - 1) + 1
    span = threshold_bin(F.col("_id"), edges)
    at = lambda k: F.get(F.array(*[F.lit(e) for e in edges]), k)
    # Differences of ids may exceed a long, so they are taken as doubles.
    low, high = at(span - 1).cast("double"), at(span).cast("double")
    within = F.floor((F.col("_id").cast("double") - low) / (high - low) * parts)
    return span * parts + F.greatest(F.lit(0), F.least(F.coalesce(within, F.lit(0)), F.lit(parts - 1)))


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``prints`` of every document, and the same of the one with
    the next smaller id as ``next_text`` and ``next_prints``; after the last comes the first.

    Texts move once: they are dealt into buckets of neighbouring ids, and the first document
    of each bucket also goes, as a guest, to the end of the one before.
    """
    docs = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("_id"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    docs = docs.withColumn("_bucket", id_bucket(docs.where("doc_id IS NOT NULL"), size))
    heads = docs.groupBy("_bucket").agg(F.max("_id").alias("_head"))
    # One row per bucket: a small table even for very large inputs.
    down = Window.orderBy(F.col("_bucket").desc())
    before = F.lag("_bucket").over(down)
    ends = heads.select("_head", before.alias("_host"), F.min("_bucket").over(Window.partitionBy()).alias("_lowest"))
    hosts = F.when(F.col("_host").isNull(), F.col("_lowest")).otherwise(F.col("_host"))
    guests = materialize(ends.select(F.col("_head").alias("_id"), hosts.alias("_host")), "guests")
    placed = docs.join(guests, "_id", "left")
    own = F.struct(F.col("_bucket").alias("bucket"), F.lit(False).alias("guest"))
    host = F.struct(F.col("_host").alias("bucket"), F.lit(True).alias("guest"))
    placed = placed.select("doc_id", "text", "_id", F.explode(F.when(F.col("_host").isNull(), F.array(own)).otherwise(F.array(own, host))).alias("at"))
    dealt = placed.select("doc_id", "text", "_id", "at.*").repartition("bucket").withColumn("prints", fingerprint(F.col("text")))
    order = Window.partitionBy("bucket").orderBy("guest", F.col("_id").desc(), "text")
    both = dealt.withColumn("next_text", F.lead("text").over(order)).withColumn("next_prints", F.lead("prints").over(order))
    return both.where("NOT guest").select("doc_id", "text", "prints", "next_text", "next_prints")
