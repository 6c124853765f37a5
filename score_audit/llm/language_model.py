"""A word-pair language model trained and queried where its words live.

The model interpolates word pairs with single words by absolute discounting; one class
stands for all unknown words. Its trie (see ``trie``) is cut by context word into parts, one
per task, since the whole may exceed any machine.

1. Documents are dealt into batches. A batch sends each distinct word once, with the words
   that follow it there and the counts from its training documents.
2. Each part adds up the counts, builds its trie and answers every batch: each word's count,
   and each pair's quantised probability.
3. Batches score their documents with the answers.

Nothing is capped or sampled: what is exchanged grows with the distinct words and pairs of
the batches. Defined cases: NULL and empty texts consist of the end alone; documents
without an id are trained on; without training documents every word is unknown.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from score_audit.llm import sequences as seq
from score_audit.llm.sketches import text_size
from score_audit.llm.substrings import deal_documents
from score_audit.llm.trie import PROBABILITIES, PairTrie

DISCOUNT = 0.75
FOLDS, HELD_OUT = 7, 2
PART_BYTES = 16 << 20
BEGIN, END = np.uint64(1), np.uint64(2)
# ASCII letters count as lower case.
CODES = seq.BYTE_CODES.copy()
CODES[65:91] = CODES[97:123]


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))


@dataclass
class Counted:
    """A batch's distinct words, ordered by part, and the distinct pairs under each."""

    words: np.ndarray
    part: np.ndarray
    fan: np.ndarray
    successors: np.ndarray
    tokens: np.ndarray
    pairs: np.ndarray
    bounds: np.ndarray
    weights: np.ndarray


def count_batch(table: pa.Table, parts: int) -> Counted:
    data, bounds = seq.text_bytes(table["text"])
    hashes, sizes = [np.zeros(0, np.uint64)], []
    for a, b in seq.chunks(bounds):
        text, own = data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a]
        starts, ends, words = seq.words(text, own)
        hashes.append(seq.span_hashes(CODES[text], starts, ends))
        sizes.append(np.diff(words))
    single, sizes = np.concatenate(hashes), np.concatenate(sizes)
    ends = np.r_[0, np.cumsum(sizes)]
    tokens, contexts = np.insert(single, ends[1:], END), np.insert(single, ends[:-1], BEGIN)
    words, index = np.unique(np.r_[tokens, contexts], return_inverse=True)
    part = (words % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    index = rank[index]
    token, context = index[: len(tokens)], index[len(tokens) :]
    keys = context.astype(np.uint64) << np.uint64(32) | tokens >> np.uint64(32)
    pairs, pair = np.unique(keys, return_inverse=True)
    fan = np.bincount((pairs >> np.uint64(32)).astype(np.int64), minlength=len(words))
    trained = np.repeat(~table["held_out"].to_numpy(), sizes + 1)
    return Counted(words[order], part[order], fan, (pairs & np.uint64(0xFFFFFFFF)).astype("<u4"), token, pair, ends + np.arange(len(ends)), trained)


def send_counts(table: pa.Table, parts: int) -> pa.Table:
    c = count_batch(table, parts)
    counts = np.bincount(c.tokens[c.weights], minlength=len(c.words)).astype("<u4")
    pair_counts = np.bincount(c.pairs[c.weights], minlength=len(c.successors)).astype("<u4")
    firsts = np.r_[0, np.cumsum(c.fan)]
    edges = np.r_[np.flatnonzero(np.r_[True, c.part[1:] != c.part[:-1]]), len(c.part)]
    rows = []
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        own = slice(int(firsts[a]), int(firsts[b]))
        rows.append((int(c.part[a]), c.words[a:b].tobytes(), counts[a:b].tobytes(), c.fan[a:b].astype("<u4").tobytes(), c.successors[own].tobytes(), pair_counts[own].tobytes()))
    part, *blobs = zip(*rows, strict=True)
    names = ("words", "counts", "fan", "successors", "pair_counts")
    return pa.table({"part": pa.array(part, pa.int64()), "batch": np.full(len(part), table["batch"][0].as_py(), np.int64), **{n: pa.array(b, pa.binary()) for n, b in zip(names, blobs, strict=True)}})


def add_up(contexts: np.ndarray, successors: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs with a count, in order, and their total counts."""
    used = counts > 0
    keys = contexts[used].astype(np.uint64)
    keys <<= np.uint64(32)
    keys |= successors[used]
    order = np.argsort(keys)
    keys, counts = keys[order], counts[used][order]
    del order
    firsts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[firsts], np.add.reduceat(counts, firsts, dtype=np.int64) if len(firsts) else np.zeros(0, np.int64)


def answer(table: pa.Table) -> pa.Table:
    """Build the part's trie from all batches' counts and look up all their pairs."""
    whole = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
    word, fan = whole("words", "<u8"), whole("fan", "<u4")
    words, index = np.unique(word, return_inverse=True)
    counts = np.bincount(index, whole("counts", "<u4"), len(words)).astype(np.int64)
    contexts = np.repeat(index.astype(np.uint32), fan)
    successors = whole("successors", "<u4")
    keys, pair_counts = add_up(contexts, successors, whole("pair_counts", "<u4"))
    owner = (keys >> np.uint64(32)).astype(np.int64)
    follows, kinds = np.bincount(owner, pair_counts, len(words)), np.bincount(owner, minlength=len(words))
    p = (pair_counts - DISCOUNT) / follows[owner]
    trie = PairTrie.build(words, np.r_[0, np.cumsum(kinds)], keys & np.uint64(0xFFFFFFFF), p)
    codes = trie.probability_codes(contexts, successors)
    # What discounting leaves to single words; everything in a context never seen.
    left = np.where(follows > 0, DISCOUNT * kinds / np.maximum(follows, 1), 1.0).astype("<f4")
    sizes = [len(x.as_py()) // 8 for x in table["words"]]
    at = np.r_[0, np.cumsum(sizes)]
    first = np.r_[0, np.cumsum(fan, dtype=np.int64)][at]
    replies = [(counts[index[a:b]].astype("<u4").tobytes(), left[index[a:b]].tobytes(), codes[i:j].tobytes()) for a, b, i, j in zip(at[:-1], at[1:], first[:-1], first[1:], strict=True)]
    return pa.table({"batch": table["batch"], "part": table["part"], **{n: pa.array(c, pa.binary()) for n, c in zip(("counts", "left", "codes"), zip(*replies, strict=True), strict=True)}})


def score_batch(table: pa.Table, replies: pa.Table, parts: int, trained: int, vocabulary: int) -> pa.Table:
    c = count_batch(table, parts)
    replies = replies.sort_by("part")
    whole = lambda name, kind: np.frombuffer(b"".join(replies[name].to_pylist()), kind)
    count = whole("counts", "<u4")[c.tokens].astype(np.float64)
    pair = PROBABILITIES[whole("codes", "<u2")][c.pairs]
    left = np.repeat(whole("left", "<f4"), c.fan)[c.pairs]
    # All unknown words share what discounting takes from the known ones.
    unknown = DISCOUNT * vocabulary / trained if trained else 1.0
    single = np.where(count > 0, (count - DISCOUNT) / max(trained, 1), unknown)
    per_doc = lambda x: np.add.reduceat(x, c.bounds[:-1])
    return pa.table(
        {
            "doc_id": table["doc_id"],
            "held_out": table["held_out"],
            "n_tokens": np.diff(c.bounds),
            "n_known": per_doc((count > 0).astype(np.int64)),
            "train_tokens": np.full(len(table), trained),
            "base_score": per_doc(np.log10((count + 1) / (trained + vocabulary + 1))),
            "score": per_doc(np.log10(np.minimum(pair + left * single, 1.0))),
        }
    )


def training_size(docs: DataFrame) -> tuple[int, int]:
    """Tokens and distinct tokens of the training documents."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n = np.zeros(0, np.uint64), 0
        for batch in batches:
            data, bounds = seq.text_bytes(batch["text"])
            found = [known]
            for a, b in seq.chunks(bounds):
                text, own = data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a]
                starts, ends, _ = seq.words(text, own)
                found.append(seq.span_hashes(CODES[text], starts, ends))
                n += len(starts) + b - a
            known = np.unique(np.concatenate(found))
        words = np.r_[known, END].view(np.int64) if n else known.view(np.int64)
        tokens = np.zeros(len(words), np.int64)
        tokens[:1] = n
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(tokens)], ["word", "tokens"])

    words = docs.where(~held_out(F.col("doc_id"))).select("text").mapInArrow(distinct, "word bigint, tokens bigint")
    row = words.groupBy("word").agg(F.sum("tokens").alias("tokens")).agg(F.sum("tokens"), F.count(F.lit(1))).first()
    return row[0] or 0, row[1]


def score_documents(docs: DataFrame) -> DataFrame:
    """Train on six of seven folds of the documents and score all of them."""
    size = text_size(docs)
    parts = int(size // PART_BYTES) + 1
    trained, vocabulary = training_size(docs)
    dealt = deal_documents(docs, size).withColumn("held_out", held_out(F.col("doc_id")))
    sent = dealt.groupBy("batch").applyInArrow(
        lambda t: send_counts(t, parts),
        "part bigint, batch bigint, words binary, counts binary, fan binary, successors binary, pair_counts binary",
    )
    replies = sent.groupBy("part").applyInArrow(answer, "batch bigint, part bigint, counts binary, left binary, codes binary")
    out = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return dealt.groupBy("batch").cogroup(replies.groupBy("batch")).applyInArrow(lambda t, r: score_batch(t, r, parts, trained, vocabulary), out)
