"""Exact removal of repeated passages, measured in words, behind a count-min filter.

A window is a fixed number of consecutive words. Every word in a window whose words also
stand anywhere else, in another document or later in the same one, is removed.

1. A count-min sketch over all documents tells which windows may repeat (see ``sketches``).
2. Documents are dealt into batches. Each batch sends every such window once, however
   often it has it, so a passage that a third of all documents share is no hot key.
3. Windows are grouped exactly, and each batch learns which of its own do repeat.
4. Each batch removes their words.

Windows are compared by 64-bit hashes of their words. Defined cases: NULL and empty texts
have no words; repeated rows are repeated text, and lose it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from score_audit.llm import sequences as seq
from score_audit.llm.sketches import count_anchors, sketch_bits, text_size

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
BATCH_BYTES = 8 << 20


def deal_documents(docs: DataFrame, size: int) -> DataFrame:
    """Documents with a ``batch`` number, in batches of about ``BATCH_BYTES``."""
    batches = size // BATCH_BYTES + 1
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("batch", F.pmod(F.xxhash64("doc_id", "text"), F.lit(batches)))


class WordWindows:
    """Words and windows of a range of documents in a text buffer."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, length: int):
        self.data = data
        self.starts, self.ends, self.bounds = seq.words(data, bounds)
        self.words = seq.span_hashes(seq.BYTE_CODES[data], self.starts, self.ends)
        self.windows = seq.window_starts(self.bounds, length)
        self.length = length

    def hashes(self) -> np.ndarray:
        return seq.rolling(self.words, self.length)[self.windows] if len(self.windows) else np.zeros(0, np.uint64)

    def anchors(self) -> np.ndarray:
        return seq.window_anchors(self.words, self.windows, self.length, ANCHOR_WORDS)


def word_windows(texts: pa.Array, length: int) -> Iterator[WordWindows]:
    data, bounds = seq.text_bytes(texts)
    for a, b in seq.chunks(bounds):
        yield WordWindows(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a], length)


def covered(n: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of ``n`` places lie in a window of ``length`` from one of the starts."""
    steps = np.bincount(starts, minlength=n + length + 1) - np.bincount(starts + length, minlength=n + length + 1)
    return np.cumsum(steps)[:n] > 0


def remove_repeats(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the other words, single-spaced
    UTF-8) of every document."""
    size = text_size(docs)

    def sampled(texts: pa.Array) -> Iterator[np.ndarray]:
        for w in word_windows(texts, length):
            anchors = w.anchors()
            yield anchors[seq.anchor_runs(anchors)]

    repeats = docs.sparkSession.sparkContext.broadcast(count_anchors(docs, sampled, sketch_bits(size)))
    dealt = deal_documents(docs, size)

    def send(table: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.uint64)]
        for w in word_windows(table["text"], length):
            found.append(w.hashes()[repeats.value.may_repeat(w.anchors())])
        window, count = np.unique(np.concatenate(found), return_counts=True)
        batch = np.full(len(window), table["batch"][0].as_py(), np.int64)
        return pa.table({"window": window.view(np.int64), "batch": batch, "several": count > 1})

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = seq.gather(batches)
        if not table:
            return
        window = table["window"].to_numpy()
        order = np.argsort(window)
        window, batch, several = window[order], table["batch"].to_numpy()[order], table["several"].to_numpy()[order]
        same = window[1:] == window[:-1]
        again = several | np.r_[same, False] | np.r_[False, same]
        yield pa.RecordBatch.from_arrays([pa.array(batch[again]), pa.array(window[again])], ["batch", "window"])

    def remove(table: pa.Table, replies: pa.Table) -> pa.Table:
        repeated = np.sort(replies["window"].to_numpy().view(np.uint64))
        counts, removed, kept = [], [], []
        for w in word_windows(table["text"], length):
            gone = covered(len(w.words), w.windows[seq.contains(repeated, w.hashes())], length)
            total = np.r_[0, np.cumsum(gone)]
            counts.append(np.diff(w.bounds))
            removed.append(np.diff(total[w.bounds]))
            kept += kept_texts(w, ~gone)
        flat = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts]).astype(np.int64)
        return pa.table({"doc_id": table["doc_id"], "n_words": flat(counts), "n_removed": flat(removed), "kept": pa.array(kept, pa.binary())})

    sent = dealt.groupBy("batch").applyInArrow(send, "window bigint, batch bigint, several boolean")
    replies = sent.repartition(size // BATCH_BYTES + 1, "window").mapInArrow(resolve, "batch bigint, window bigint")
    out = "doc_id bigint, n_words bigint, n_removed bigint, kept binary"
    return dealt.groupBy("batch").cogroup(replies.groupBy("batch")).applyInArrow(remove, out)


def kept_texts(w: WordWindows, keep: np.ndarray) -> Iterator[bytes]:
    """The kept words of each document, joined by one space."""
    starts, ends = w.starts[keep], w.ends[keep]
    # One byte after each word becomes its space; the last one of a document is cut off.
    marks = np.bincount(starts, minlength=len(w.data) + 2) - np.bincount(ends + 1, minlength=len(w.data) + 2)
    inside = np.cumsum(marks)[: len(w.data) + 1] > 0
    spaced = np.append(w.data, np.uint8(32))
    spaced[ends] = np.where(seq.SOLID[spaced[ends]], spaced[ends], 32)
    places = np.searchsorted(starts, np.r_[w.starts, len(w.data) + 1][w.bounds])
    for a, b in zip(places[:-1], places[1:], strict=True):
        yield spaced[starts[a] : ends[b - 1]][inside[starts[a] : ends[b - 1]]].tobytes() if b > a else b""
