"""Phrases whose words stand together more often than their parts let expect.

Phrases of up to four words are far too many to count all. A first pass finds those that may
be frequent. Phrases are dealt by hash into parts, each with a Misra-Gries summary: counters
for some of its phrases, of which the smallest go when there are too many, all others losing
as much. With more counters than the part has phrases per required use, no counter loses that
many uses, so every frequent phrase still has one in the end. Summaries merge, so each task
sends its own, and none is ever larger than its counters. Should a part get more phrases than
expected, it keeps more counters rather than lose a frequent phrase.

The survivors' hashes become a filter of a few bits each, sent to all tasks. A second pass
counts exactly, by their words, the phrases that pass it.

Each language is counted by itself. Defined cases: a NULL language is ``und``; NULL and empty
texts have no words; punctuation and line ends part phrases; a language without frequent
phrases, like an empty table, gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from score_audit.llm import sequences as seq
from score_audit.llm.sketches import text_size
from score_audit.sources.storage import materialize

MAX_WORDS = 4
MIN_COUNT = 30
# A phrase goes if a longer one around it has this share of its uses.
CONTAINED_PERCENT = 80
TOP = 2000
# Text whose phrases a task counts at once, and text per summary.
BATCH_BYTES = 2 << 20
PART_BYTES = 16 << 20
# Counters in a row, small enough that a task can hold some thousand rows.
ROW_COUNTERS = 1 << 10
# The filter: bits for each surviving phrase, and at most 256 MB in all.
FILTER_BITS, MAX_FILTER_BITS = 24, 1 << 31
BREAKS = np.isin(np.arange(256), [*b".,;:!?", 10, 11, 12, 13])
INSIDE = ~BREAKS & ~np.isin(np.arange(256), [9, 32])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Phrases:
    """Phrases of one to ``MAX_WORDS`` words of some documents: where each begins in the list
    of words, how many it has, and a hash of its words and language."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    languages: np.ndarray
    first: np.ndarray
    size: np.ndarray
    hashes: np.ndarray

    def texts(self, some: np.ndarray) -> pa.Array:
        """Words of the chosen phrases, joined by one space."""
        first, size = self.first[some], self.size[some]
        word = seq.ranges(first, size)
        sizes = self.ends[word] - self.starts[word] + 1
        ends = np.cumsum(sizes)
        data = self.data[seq.ranges(self.starts[word], sizes)]
        data[ends - 1] = 32
        # The space after the last word is left out again.
        last = np.cumsum(size) - 1
        keep = np.ones(len(data), bool)
        keep[ends[last] - 1] = False
        return seq.binary_array(data[keep], np.diff(np.r_[0, ends[last]]) - 1).cast(pa.string())


def find_phrases(batch: pa.RecordBatch, max_words: int) -> Iterator[tuple[list[str], Phrases]]:
    """The languages of a batch of documents and its phrases, some megabytes at a time."""
    data, bounds = seq.text_bytes(batch["text"])
    names = batch["lang"].dictionary_encode()
    languages, own = names.dictionary.to_pylist(), names.indices.to_numpy()
    salts = np.array([int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest()) for name in languages], np.uint64)
    for a, b in seq.chunks(bounds, BATCH_BYTES):
        part, edges = LOWER[data[bounds[a] : bounds[b]]], bounds[a : b + 1] - bounds[a]
        inside = INSIDE[part]
        before, after = np.r_[False, inside[:-1]], np.r_[inside[1:], False]
        inner = edges[(edges > 0) & (edges < len(part))]
        before[inner], after[inner - 1] = False, False
        starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        document = np.searchsorted(edges, starts, "right") - 1
        piece = np.cumsum(BREAKS[part])[starts] + document
        words = [np.zeros(0, np.uint64)]
        for i, j in seq.chunks(np.r_[starts, len(part)]):
            codes = seq.BYTE_CODES[part[starts[i] : ends[j - 1]]]
            words.append(seq.span_hashes(codes, starts[i:j] - starts[i], ends[i:j] - starts[i]))
        words = np.concatenate(words)
        language = own[a:b][document]
        found = [np.flatnonzero(piece[: max(0, len(piece) - n + 1)] == piece[n - 1 :]) for n in range(1, max_words + 1)]
        hashes = [seq.rolling(words, n)[at] for n, at in enumerate(found, 1)]
        first = np.concatenate(found)
        size = np.repeat(np.arange(1, max_words + 1), [len(x) for x in found])
        hashed = seq.mix(np.concatenate(hashes) ^ salts[language[first]]) if len(first) else np.zeros(0, np.uint64)
        yield languages, Phrases(np.append(part, np.uint8(32)), starts, ends, language, first, size, hashed)


class Summary:
    """A Misra-Gries summary: counters by key, and how much each may have lost.

    ``capacity`` bounds the counters as long as it exceeds all uses divided by ``threshold``.
    Summaries that arrive wait until they have as many counters, and are merged together.
    """

    def __init__(self, capacity: int, threshold: int):
        self.capacity, self.threshold, self.lost = capacity, threshold, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.size += len(keys)
        if self.size > self.capacity:
            self.merge()

    def merge(self) -> None:
        keys, counts = (np.concatenate(x) for x in zip((self.keys, self.counts), *self.waiting, strict=True))
        self.waiting, self.size = [], 0
        self.keys, at = np.unique(keys, return_inverse=True)
        self.counts = np.bincount(at, counts, len(self.keys)).astype(np.int64)
        if len(self.keys) > self.capacity:
            # The largest counter beyond the capacity says what all others lose.
            beyond = len(self.keys) - self.capacity - 1
            less = min(int(np.partition(self.counts, beyond)[beyond]), self.threshold - 1 - self.lost)
            self.counts -= less
            self.lost += less
            left = self.counts > 0
            self.keys, self.counts = self.keys[left], self.counts[left]

    def frequent(self) -> np.ndarray:
        """Keys of all phrases that may have reached the threshold."""
        self.merge()
        return self.keys[self.counts + self.lost >= self.threshold]


def surviving_keys(texts: DataFrame, parts: int, capacity: int, min_count: int, max_words: int) -> DataFrame:
    """``part``, ``keys`` and their number ``n``: all frequent phrases, and perhaps others."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, phrases in find_phrases(batch, max_words):
                part, key = split_hash(phrases.hashes, parts)
                placed, counts = np.unique(part << np.uint64(32) | key, return_counts=True)
                part, key = (placed >> np.uint64(32)).astype(np.int64), placed.astype("<u4")
                first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else part
                # Places in rows count from the start of each part.
                place = np.arange(len(part)) - np.repeat(first, np.diff(np.r_[first, len(part)]))
                edges = np.r_[np.flatnonzero(place % ROW_COUNTERS == 0), len(part)]
                # More uses than required tell nothing more, and none weighs a summary down.
                counts = np.minimum(counts, min_count).astype("<u4")
                packed = [seq.binary_array(x.view(np.uint8), 4 * np.diff(edges)) for x in (key, counts)]
                yield pa.RecordBatch.from_arrays([pa.array(part[edges[:-1]]), *packed], ["part", "keys", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries: dict[int, Summary] = {}
        for batch in batches:
            for part, keys, counts in zip(*(batch[c] for c in ("part", "keys", "counts")), strict=True):
                own = summaries.setdefault(part.as_py(), Summary(capacity, min_count))
                own.add(np.frombuffer(keys.as_py(), "<u4"), np.frombuffer(counts.as_py(), "<u4"))
        for part, own in summaries.items():
            keys = own.frequent()
            columns = [pa.array([part]), pa.array([keys.astype("<u4").tobytes()], pa.binary()), pa.array([len(keys)])]
            yield pa.RecordBatch.from_arrays(columns, ["part", "keys", "n"])

    sent = texts.mapInArrow(summarise, "part bigint, keys binary, counts binary")
    return sent.repartition(parts, "part").mapInArrow(merge, "part bigint, keys binary, n bigint")


def split_hash(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Part and key of each phrase."""
    return (hashes >> np.uint64(32)) % np.uint64(parts), hashes & np.uint64(0xFFFFFFFF)


def filter_places(part: np.ndarray, key: np.ndarray, size: int) -> list[np.ndarray]:
    """Three bits of the filter for each phrase; every part has ``size`` bits of its own."""
    spread = seq.mix(key + np.uint64(1))
    return [part * np.uint64(size) + (spread >> np.uint64(21 * k)) % np.uint64(size) for k in range(3)]


def passing(packed: bytes, hashes: np.ndarray, parts: int, size: int) -> np.ndarray:
    """Which phrases have all their bits set in the filter."""
    data = np.frombuffer(packed, np.uint8)
    bits = [data[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) for place in filter_places(*split_hash(hashes, parts), size)]
    return (bits[0] & bits[1] & bits[2] & 1).astype(bool)


def build_filter(survivors: DataFrame, parts: int) -> tuple[Broadcast, int]:
    """The filter of all surviving phrases and the bits of each part."""
    n = survivors.agg(F.sum("n")).first()[0] or 0
    size = 8 * max(8, min(FILTER_BITS * n // parts, MAX_FILTER_BITS // parts) // 8)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, keys in zip(batch["part"], batch["keys"], strict=True):
                bits = np.zeros(size, bool)
                key = np.frombuffer(keys.as_py(), "<u4").astype(np.uint64)
                for places in filter_places(np.zeros(1, np.uint64), key, size):
                    bits[places] = True
                packed = np.packbits(bits, bitorder="little").tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([part.as_py()]), pa.array([packed], pa.binary())], ["part", "bits"])

    packed = bytearray(parts * size // 8)
    for row in survivors.select("part", "keys").mapInArrow(pack, "part bigint, bits binary").toLocalIterator():
        packed[row["part"] * size // 8 : (row["part"] + 1) * size // 8] = row["bits"]
    return survivors.sparkSession.sparkContext.broadcast(bytes(packed)), size


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, part_bytes: int = PART_BYTES) -> DataFrame:
    """``lang``, ``phrase``, ``size`` (its words) and ``uses`` of all phrases used at least
    ``min_count`` times; one row of each language has no phrase and counts all its words."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    parts = int(text_size(docs) // part_bytes) + 1
    # A text has at most one word for every two bytes, and each begins a phrase of every size.
    capacity = max_words * part_bytes // 2 // min_count + 1
    survivors = materialize(surviving_keys(texts, parts, capacity, min_count, max_words), "phrase-keys")
    packed, size = build_filter(survivors, parts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for languages, phrases in find_phrases(batch, max_words):
                names = pa.array(languages, pa.string())
                words = np.bincount(phrases.languages, minlength=len(languages))
                yield counted(names, pa.nulls(len(languages), pa.string()), np.zeros(len(languages)), words)
                some = np.flatnonzero(passing(packed.value, phrases.hashes, parts, size))
                _, at, uses = np.unique(phrases.hashes[some], return_index=True, return_counts=True)
                own = some[at]
                yield counted(names.take(pa.array(phrases.languages[phrases.first[own]])), phrases.texts(own), phrases.size[own], uses)

    found = texts.mapInArrow(count, "lang string, phrase string, size bigint, uses bigint")
    total = found.groupBy("lang", "phrase", "size").agg(F.sum("uses").alias("uses"))
    return total.where((F.col("uses") >= min_count) | F.col("phrase").isNull())


def counted(lang: pa.Array, phrase: pa.Array, size: np.ndarray, uses: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([lang, phrase, pa.array(size.astype(np.int64)), pa.array(uses.astype(np.int64))], ["lang", "phrase", "size", "uses"])


def exact(name: str) -> Column:
    """A count as a decimal, whose products don't overflow."""
    return F.col(name).cast("decimal(20,0)")


def part_of(words: Column, start: Column | int, size: Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, max_words: int = MAX_WORDS, part_bytes: int = PART_BYTES) -> DataFrame:
    """The ``top`` phrases of each language by ``score``, from ``rank`` 1 on.

    A phrase used ``a`` times is cut into two parts, used ``l`` and ``r`` times, where these
    explain it best; the score is 2,000,000 a / (l + r), so at most 1,000,000. ``n`` counts the
    language's words. Phrases that mostly stand inside one longer phrase are left out.
    """
    counts = materialize(frequent_phrases(docs, min_count, max_words, part_bytes), "phrases")
    totals = counts.where("phrase IS NULL").select("lang", F.col("uses").alias("n"))
    parts = counts.where("phrase IS NOT NULL")
    words = F.split("phrase", " ")
    candidates = parts.where("size > 1").withColumnRenamed("uses", "a")

    def runs(n: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(words) - n + 1), lambda i: part_of(words, i, n))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size(words) - 1), runs))
    around = candidates.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    own = candidates.join(around, ["lang", "phrase"], "left")
    own = own.where(F.col("around").isNull() | (100 * exact("around") < CONTAINED_PERCENT * exact("a"))).drop("around")

    cuts = own.withColumn("k", F.explode(F.sequence(F.lit(1).cast("long"), F.col("size") - 1)))
    k = F.col("k").cast("int")
    cuts = cuts.select("lang", "phrase", "a", "k", part_of(words, 1, k).alias("left"), part_of(words, k + 1, F.size(words) - k).alias("right"))
    for side, uses in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("uses").alias(uses)), ["lang", side])
    scored = cuts.select("*", (2_000_000 * exact("a")).alias("twice"), (exact("l") + exact("r")).alias("both")).withColumn("score", F.expr("twice div both"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")

    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # Each share of a language keeps its best, so no task orders them all.
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = lowest.withColumn("share", share).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
