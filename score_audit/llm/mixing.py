"""Mixing sources to target weights by pivotal rounding.

Each source gets a target number of words; its documents should then be repeated
``target / words`` times, which is rarely whole. Whole repeats are certain. The fractions
are rounded dependently: two documents trade probability until one of them is decided, in
amounts that keep their expected words together unchanged. So a source misses its target
by less than one document, and every document keeps its own expected count.

Documents are dealt into small blocks that trade among themselves and leave one undecided
document each; these are dealt and traded again, level by level, like a reduction tree, so
a source of any size spreads over all tasks. Random draws are hashes of the document and
the seed: reruns agree, whatever the partitions.

Defined cases: NULL and blank texts have size 0 and are never taken; a NULL source is a
source of its own, ordered last; rows alike in id, source and size are taken or left
together; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from score_audit.llm.text import whole_rows, word_count
from score_audit.sources.storage import materialize

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK = 64


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` of every source.

    Weights repeat over the sources in order. Targets share out all words by weight; none
    exceeds ``max_repeats`` times its source, and what that leaves goes to the others by
    weight: a common level times the weight, capped. Only one row per source is windowed.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = per_source.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights)))
    weighted = weighted.withColumn("cap", F.col("source_size") * float(max_repeats))
    # Sources in the order in which they reach their caps: the level is the first at which
    # the next source stays below its cap; treating more as capped only lowers it.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - capped) / open_weight
    levels = weighted.withColumn("level", F.when(level * F.col("weight") <= F.col("cap"), level))
    target = F.least("cap", F.max("level").over(everything) * F.col("weight"))
    return levels.select("source", "source_size", "documents", F.coalesce(target, F.col("cap")).alias("target"))


def draw(*parts: Column) -> Column:
    """A repeatable number in [0, 1) for the given values."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def trade(a: Column, b: Column, luck: Column) -> tuple[Column, Column, Column]:
    """Trade between two undecided documents: whether ``a`` is the one decided, whether the
    decided one is taken, and the probability left to the other."""
    rise = F.least((1 - a["p"]) * a["size"], b["p"] * b["size"])
    fall = F.least(a["p"] * a["size"], (1 - b["p"]) * b["size"])
    up = luck * (rise + fall) < fall
    first = F.when(up, (1 - a["p"]) * a["size"] <= b["p"] * b["size"]).otherwise(a["p"] * a["size"] <= (1 - b["p"]) * b["size"])
    taken = up == first
    moved = F.when(up, rise).otherwise(-fall)
    left = F.when(first, b["p"] - moved / b["size"]).otherwise(a["p"] + moved / a["size"])
    return first, taken, F.greatest(F.lit(0.0), F.least(F.lit(1.0), left))


def _settle(seed: int) -> Column:
    """Fold the ``items`` of a block: ``done`` documents with ``taken``, and the one ``open``."""
    decided = "array<struct<doc_id:bigint,size:bigint,copies:bigint,taken:boolean>>"
    item = lambda x, taken: F.struct(x["doc_id"].alias("doc_id"), x["size"].alias("size"), x["copies"].alias("copies"), taken.alias("taken"))

    def step(state: Column, b: Column) -> Column:
        a = state["open"]
        first, taken, left = trade(a, b, draw(a["key"], b["key"], F.lit(seed)))
        pick = lambda name: F.when(first, b[name]).otherwise(a[name])
        rest = F.struct(pick("key").alias("key"), pick("doc_id").alias("doc_id"), pick("size").alias("size"), pick("copies").alias("copies"), left.alias("p"))
        gone = F.when(first, item(a, taken)).otherwise(item(b, taken))
        return F.struct(F.concat(state["done"], F.array(gone)).alias("done"), rest.alias("open"))

    start = F.struct(F.array().cast(decided).alias("done"), F.get(F.col("items"), F.lit(0)).alias("open"))
    return F.aggregate(F.slice("items", 2, F.size("items")), start, step)


def mix(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """Decide how often each document (``doc_id``, ``source``, ``size`` in words) is taken.

    Returns these with ``copies`` (equal rows), ``source_size``, ``target`` and ``repeats``.
    """
    targets = materialize(source_targets(sizes, weights, max_repeats), "targets")
    rows = sizes.groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("copies"))
    rows = rows.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    ratio = F.when(F.col("size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_repeats)))).otherwise(0.0)
    rows = rows.withColumn("whole", F.floor(ratio).cast("long")).withColumn("p", ratio - F.floor(ratio))
    key = F.xxhash64("doc_id", "size", F.lit(seed))
    undecided = rows.where("p > 0").select(
        "source", "documents", F.struct(key.alias("key"), "doc_id", F.col("size"), "copies", "p").alias("item")
    )
    # Equal rows count with their words together.
    undecided = undecided.withColumn("item", F.col("item").withField("size", F.col("item.size") * F.col("item.copies")))
    largest = targets.agg(F.max("documents")).first()[0] or 0
    decided, level = [], 0
    while True:
        blocks = F.ceil(F.col("documents") / float(BLOCK ** (level + 1)))
        block = F.pmod(F.xxhash64("item.key", F.lit(level)), blocks)
        settled = undecided.groupBy("source", "documents", block.alias("block")).agg(F.sort_array(F.collect_list("item")).alias("items"))
        settled = materialize(settled.select("source", "documents", _settle(seed).alias("state")), "mixing")
        decided.append(settled.select("source", F.explode("state.done").alias("d")).select("source", "d.*"))
        undecided = settled.select("source", "documents", F.col("state.open").alias("item"))
        level += 1
        if BLOCK**level >= largest:
            break
    last = undecided.select("source", "item.doc_id", "item.size", "item.copies", (draw(F.col("item.key"), F.lit(seed)) < F.col("item.p")).alias("taken"))
    for more in decided:
        last = last.unionByName(more)
    extra = last.where("taken").select(
        F.col("source").alias("_source"), F.col("doc_id").alias("_id"), F.expr("size div copies").alias("_size"), F.lit(1).alias("extra")
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))
    repeats = F.col("whole") + F.coalesce("extra", F.lit(0))
    return rows.join(extra, same, "left").select("doc_id", "source", "size", "copies", "source_size", "target", repeats.alias("repeats"))


def document_sizes(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", word_count(F.col("text")).alias("size"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """The documents of the mix, each row as often as it is taken, with all columns."""
    taken = mix(materialize(document_sizes(docs), "sizes"), weights, max_repeats, seed).where("repeats > 0")
    taken = taken.select(*[F.col(c).alias(f"taken_{c}") for c in ("doc_id", "source", "size", "repeats")])
    rows = whole_rows(docs, F.col("doc_id").cast("long").alias("doc_id"), "source", word_count(F.col("text")).alias("size"))
    same = [F.col(c).eqNullSafe(F.col(f"taken_{c}")) for c in ("doc_id", "source", "size")]
    again = F.explode(F.sequence(F.lit(1).cast("long"), F.col("taken_repeats")))
    return rows.join(taken, same).select("document", again.alias("again")).select("document.*")
