"""Spelling variants: words one edit away from a much more frequent one.

The vocabulary is indexed by position and letter: for every pair of these a set of bits has
one bit for each word with that letter there. A word is looked up by running through its
letters while two kinds of sets are kept for the whole index at once: the words that agree so
far, and those that differ by one letter so far, replaced, missing or extra. For the last two
the letters are compared one position apart. Index words are ordered by frequency, so the
lowest bit of a result is the most frequent near word, and no pairs are ever listed.

Two words one edit apart share their first or their last letters, and their lengths differ by
one at most. So words are dealt into index groups by these letters and the shorter length.
A group too large for one index gets several, and all its words are looked up in each.

Defined cases: NULL and short words are left out; a word without near words has ``n_near`` 0
and is its own root; an empty table gives none.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from score_audit.sources.storage import materialize

LETTERS = r"A-Za-zÀ-ÿ"
MIN_CHARS = 6
MIN_COUNT = 5
# How many times as frequent a word's form must be.
RATIO = 5
# Words in an index: one bit each in every set.
INDEX_WORDS = 1 << 14
# Machine words in a set times words looked up together.
LOOKUP = 1 << 19


def letter_words(text: Column) -> Column:
    """Runs of letters, A to Z in lower case; none for NULL."""
    runs = F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[^{LETTERS}]+"), "")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.transform(runs, lambda w: F.when(F.octet_length(w) == F.length(w), F.lower(w)).otherwise(F.translate(w, upper, lower)))


class PositionIndex:
    """Bit sets of words of ``length`` and ``length + 1`` letters by position and letter."""

    def __init__(self, letters: np.ndarray, kinds: int, sizes: np.ndarray, length: int):
        self.letters, self.kinds, self.length = letters, kinds, length
        self.short, self.long = self._bits(sizes == length), self._bits(sizes == length + 1)
        self.everything = self.short | self.long

    def _bits(self, chosen: np.ndarray) -> np.ndarray:
        width = 64 * max(1, -(-chosen.shape[-1] // 64))
        padded = np.zeros((*chosen.shape[:-1], width), bool)
        padded[..., : chosen.shape[-1]] = chosen
        return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)

    def at(self, position: int) -> np.ndarray:
        """One set for each letter: the words that have it at this position."""
        if not 0 <= position < self.letters.shape[1]:
            return np.zeros((self.kinds, len(self.everything)), np.uint64)
        return self._bits(self.letters[:, position] == np.arange(self.kinds)[:, None])

    def one_edit(self, words: np.ndarray, size: int, shared: int) -> tuple[np.ndarray, np.ndarray]:
        """For words of ``size`` letters, the index words one edit away, and those with the
        same first ``shared`` letters."""
        exact = np.repeat(self.everything[None], len(words), 0)
        replaced, extra, missing = (np.zeros_like(exact) for _ in range(3))
        same_start = exact
        before, here, after = self.at(-1), self.at(0), self.at(1)
        for i in range(size):
            letter = words[:, i]
            missing = (missing & before[letter]) | exact
            extra = (extra | exact) & after[letter]
            replaced = (replaced & here[letter]) | (exact & ~here[letter])
            exact = exact & here[letter]
            same_start = exact if i < shared else same_start
            before, here, after = here, after, self.at(i + 2)
        near = missing & self.short if size > self.length else (replaced & self.short) | ((extra | exact) & self.long)
        return near, same_start


def look_up(table: pa.Table) -> pa.Table:
    """Near words of every word of a group: how many, and the most frequent one."""
    table = table.sort_by([("n", "descending"), ("word", "ascending")])
    length, by_end, shared = (table[c][0].as_py() for c in ("length", "by_end", "shared"))
    sizes, indexed = table["size"].to_numpy(), np.flatnonzero(table["indexed"].to_numpy(zero_copy_only=False))
    text = np.array(table["word"].to_pylist(), f"U{length + 1}").view(np.uint32).reshape(len(table), length + 1)
    known, letters = np.unique(text, return_inverse=True)
    letters = letters.reshape(text.shape)
    index = PositionIndex(letters[indexed], len(known), sizes[indexed], length)
    found = []
    for size in (length, length + 1):
        own = np.flatnonzero(sizes == size)
        step = max(1, LOOKUP // len(index.everything))
        for at in range(0, len(own), step):
            some = own[at : at + step]
            near, same_start = index.one_edit(letters[some], size, shared)
            # Words that share both ends count where the first letters lead.
            near &= ~same_start if by_end else same_start
            count = np.bitwise_count(near).sum(axis=1, dtype=np.int64)
            hit = np.flatnonzero(count)
            first = np.argmax(near[hit] != 0, axis=1)
            word = near[hit, first]
            lowest = np.bitwise_count((word & (~word + np.uint64(1))) - np.uint64(1))
            found.append((some[hit], count[hit], indexed[first * 64 + lowest]))
    at, count, best = (np.concatenate(x) for x in zip(*found, strict=True))
    return pa.table({"word": table["word"].take(at), "n_near": count, "form": table["word"].take(best), "form_n": table["n"].take(best)})


def near_words(vocabulary: DataFrame, min_chars: int, index_words: int = INDEX_WORDS) -> DataFrame:
    """``word``, ``n_near``, ``form`` and ``form_n`` (the most frequent near word, the smallest
    of equals) for every ``word`` with near ones."""
    shared = min_chars // 2
    size = F.length("word")
    buckets = vocabulary.count() // index_words + 1

    def place(length: Column, by_end: bool) -> Column:
        letters = F.right("word", F.lit(shared)) if by_end else F.left("word", F.lit(shared))
        return F.struct(length.alias("length"), F.lit(by_end).alias("by_end"), F.pmod(F.xxhash64(letters), F.lit(buckets)).alias("bucket"))

    places = F.array(*[place(size - less, by_end) for less in (0, 1) for by_end in (False, True)])
    placed = vocabulary.select("word", "n", size.alias("size"), F.explode(F.filter(places, lambda p: p["length"] >= min_chars)).alias("at")).select("word", "n", "size", "at.*")
    keys = ["length", "by_end", "bucket"]
    # At most one row for every ``index_words`` placed words.
    large = placed.groupBy(keys).agg(F.ceil(F.count(F.lit(1)) / index_words).alias("indexes")).where("indexes > 1")
    indexes = F.coalesce("indexes", F.lit(1))
    dealt = placed.join(F.broadcast(large), keys, "left").select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), indexes - 1)).alias("index"), F.pmod(F.xxhash64("word"), indexes).alias("own")
    )
    dealt = dealt.select("word", "n", "size", *keys, "index", (F.col("index") == F.col("own")).alias("indexed"), F.lit(shared).alias("shared"))
    found = dealt.groupBy(*keys, "index").applyInArrow(look_up, "word string, n_near bigint, form string, form_n bigint")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")
    )


def spelling_variants(words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, ratio: int = RATIO, index_words: int = INDEX_WORDS) -> DataFrame:
    """Group the words of a text by spelling; ``words`` has one row per occurrence of ``word``.

    Gives each frequent ``word`` its uses ``n``, its near words ``n_near``, its ``form`` (the
    most frequent near word, if used ``ratio`` times as often) with ``form_n``, and the
    ``root`` where following the forms ends.
    """
    counts = words.where(F.length("word") >= min_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = materialize(counts.where(F.col("n") >= min_count), "vocabulary")
    is_form = F.col("form_n") >= ratio * F.col("n")
    joined = vocabulary.join(near_words(vocabulary, min_chars, index_words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), *[F.when(is_form, F.col(c)).alias(c) for c in ("form", "form_n")]
    )
    variants = materialize(joined.withColumn("root", F.coalesce("form", "word")), "variants")
    # Every form is ``ratio`` times as frequent as the word before it, so chains are short; each
    # step doubles how far a root reaches.
    most = variants.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(1 + math.log(most, max(2, ratio))))):
        further = variants.where("form IS NOT NULL").select(F.col("word").alias("_through"), F.col("root").alias("_root"))
        variants = variants.join(further, F.col("root") == F.col("_through"), "left").withColumn("root", F.coalesce("_root", "root")).drop("_through", "_root")
        variants = materialize(variants, "variants")
    return variants.select("word", "form", "root", "n", "n_near", "form_n")
