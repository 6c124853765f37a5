"""Choosing documents like a target by importance resampling.

Two simple generative models, each a distribution over hashed words and word pairs, are
counted: one over the target documents, one over all. A document's weight is the ratio of
its probabilities under both, per n-gram, so that long and short texts compare. Adding
Gumbel noise to the scaled log weights and taking the largest draws documents without
replacement in proportion to their weights.

Only the two vectors of counts, of fixed size, reach Spark's driver program. The noise is a
hash of the document id, so reruns agree. Defined cases: texts without words have weight 1
(log 0); without any target document all weights are alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from score_audit.llm import sequences as seq
from score_audit.llm.mixing import draw
from score_audit.operators.joins import keep_matching
from score_audit.operators.ordering import global_positions
from score_audit.sources.storage import materialize

BUCKETS = 1 << 15
# Log weights per n-gram are multiplied by this before noise is added: noise then decides
# between documents of like quality, not between clean text and junk.
SHARPNESS = 100.0


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket of every word and word pair, and the document in the column it belongs to."""
    data, bounds = seq.text_bytes(texts)
    for a, b in seq.chunks(bounds):
        part, own = data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a]
        starts, ends, words = seq.words(part, own)
        single = seq.span_hashes(seq.BYTE_CODES[part], starts, ends)
        doc = np.repeat(np.arange(a, b), np.diff(words))
        inner = doc[1:] == doc[:-1]
        pairs = seq.mix(single[:-1] * seq.BASE + single[1:])[inner]
        yield np.concatenate([single, pairs]) % np.uint64(BUCKETS), np.concatenate([doc, doc[1:][inner]])


def count_features(docs: DataFrame) -> np.ndarray:
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for bucket, _ in features(batch["text"]):
                counts += np.bincount(bucket.astype(np.int64), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], ["bucket", "n"])

    summed = docs.select("text").mapInArrow(partial, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS)
    for row in summed.collect():
        counts[row["bucket"]] = row["n"]
    return counts


def importance(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id``, ``n_features`` and ``log_weight`` (per n-gram) of every document."""
    shares = [(c + 1) / (c.sum() + BUCKETS) for c in (count_features(target), count_features(docs))]
    ratio = docs.sparkSession.sparkContext.broadcast(np.log(shares[0] / shares[1]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, total = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            for bucket, doc in features(batch["text"]):
                n += np.bincount(doc, minlength=batch.num_rows)
                total += np.bincount(doc, ratio.value[bucket], minlength=batch.num_rows)
            columns = [batch["doc_id"].cast(pa.int64()), pa.array(n), pa.array(total / np.maximum(n, 1))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_features", "log_weight"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_features bigint, log_weight double")


def resample(docs: DataFrame, target_ids: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """Add to ``importance`` the noisy ``key`` and ``kept``: whether the document is among
    the ``share`` of all with the largest keys."""
    weighed = importance(docs, keep_matching(docs, target_ids, ["doc_id"]))
    luck = F.greatest(draw(F.coalesce("doc_id", F.lit(-1)), F.lit(seed)), F.lit(1e-300))
    keyed = weighed.withColumn("key", F.col("log_weight") * SHARPNESS - F.log(-F.log(luck)))
    # Sorting reads its input twice; the texts are scored once.
    ranked = global_positions(materialize(keyed, "importance"), [F.col("key").desc(), F.col("doc_id")], "place", name="resampling")
    return ranked.withColumn("kept", F.col("place") <= math.ceil(share * docs.count())).drop("place")


def target_share(labels: DataFrame) -> float:
    """Share of good documents among the labelled ones; 1 without labels."""
    share = labels.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    return 1.0 if share is None else share
