"""SimHash near-duplicates, linked by a self-join of binary tries.

A text's 64-bit fingerprint has a bit set where most of its shingles' hashes have it, so
texts that share most shingles differ in few bits. Fingerprints within the bit budget are
found by walking a binary trie against itself: a pair of nodes carries the bits in which
their prefixes differ and is dropped once these exceed the budget.

To spread the trie over tasks, fingerprints are cut into budget + 1 blocks of bits. Two
fingerprints within the budget agree on a whole block, so one trie per block value finds
every pair. Copies share a fingerprint and meet only as one trie leaf; tasks pass on one
link for each fingerprint that joins a group, never all pairs.

Defined cases: texts without words (NULL, empty, blank) have fingerprint 0 and are linked
like any other; texts shorter than a shingle are one shingle; repeated rows share a group;
rows without a document id name a group only if all of it has none; rows that share an id
but not their text are documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from score_audit.llm.components import connected_components
from score_audit.llm.sequences import gather
from score_audit.llm.text import whole_rows
from score_audit.operators.joins import MAX_BROADCAST_KEYS
from score_audit.sources.storage import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
# Node pairs walked at once; more wait on a stack, so memory stays bounded.
FRONTIER = 1 << 20
# Fingerprints whose tries one task joins.
TASK_CODES = 1 << 20


def fingerprint(text: bytes, n: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text's ``n``-word shingles, ASCII letters lower-cased."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(n, len(words)))), strict=False)
    digest, seed, join = xxhash.xxh64_intdigest, SEED, b" ".join
    hashes = np.array([digest(join(s), seed) for s in shingles], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * ones > len(hashes)).tolist())


def identified(rows: DataFrame, *columns: str) -> DataFrame:
    """``doc_id`` and ``text_hash``, which tell documents apart, and other columns."""
    return rows.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), *columns)


def fingerprints(docs: DataFrame, n: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``bits`` (the fingerprint as a signed number) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.cast(batch["text"], pa.binary())
            bits = np.array([fingerprint(t.as_py() or b"", n) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(bits)], ["doc_id", "text_hash", "bits"])

    return identified(docs, "text").mapInArrow(run, "doc_id bigint, text_hash bigint, bits bigint")


def trie_pairs(codes: np.ndarray, shared: int, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of sorted distinct codes that agree on the first ``shared`` bits and
    differ in at most ``budget`` of the others.

    A trie node is a range of the sorted codes.
    """
    if not len(codes):
        return
    heads = codes >> np.uint64(64 - shared)
    starts = np.flatnonzero(np.r_[True, heads[1:] != heads[:-1]])
    ends = np.r_[starts[1:], len(codes)]
    some = ends - starts > 1
    starts, ends = starts[some], ends[some]
    stack = [(shared, starts, ends, starts, ends, np.zeros(len(starts), np.int8))]

    def middle(lo: np.ndarray, bit: np.uint64) -> np.ndarray:
        """Where the codes of a node, all alike above ``bit``, start to have it set."""
        return np.searchsorted(codes, (codes[lo] & ~((bit << np.uint64(1)) - np.uint64(1))) | bit)

    while stack:
        depth, a0, a1, b0, b1, off = stack.pop()
        if not len(a0):
            continue
        if len(a0) > FRONTIER:
            half = len(a0) // 2
            stack += [(depth, *(x[half:] for x in (a0, a1, b0, b1, off))), (depth, *(x[:half] for x in (a0, a1, b0, b1, off)))]
            continue
        leaf = (a1 - a0 == 1) & (b1 - b0 == 1)
        if leaf.any():
            i, j = a0[leaf], b0[leaf]
            near = (i != j) & (np.bitwise_count(codes[i] ^ codes[j]) <= budget)
            yield i[near], j[near]
            a0, a1, b0, b1, off = (x[~leaf] for x in (a0, a1, b0, b1, off))
        if depth == 64 or not len(a0):
            continue
        bit = np.uint64(1) << np.uint64(63 - depth)
        am, bm, own = np.clip(middle(a0, bit), a0, a1), np.clip(middle(b0, bit), b0, b1), a0 == b0
        pairs = [(a0, am, b0, bm, off), (am, a1, bm, b1, off), (a0, am, bm, b1, off + 1)]
        pairs.append(tuple(x[~own] for x in (am, a1, b0, bm, off + 1)))
        a0, a1, b0, b1, off = (np.concatenate(x) for x in zip(*pairs, strict=True))
        live = (a1 > a0) & (b1 > b0) & (off <= budget) & ((a0 != b0) | (a1 - a0 > 1))
        stack.append((depth + 1, *(x[live] for x in (a0, a1, b0, b1, off))))


def near_links(codes: DataFrame, budget: int) -> DataFrame:
    """Links between distinct ``bits`` that differ in at most ``budget`` bits: enough of them to
    connect every group, at most one per code and block."""
    blocks = budget + 1
    width = 64 // blocks
    turned = lambda k: F.shiftleft("bits", k * width).bitwiseOR(F.shiftrightunsigned("bits", 64 - k * width)) if k else F.col("bits")
    # Each code once per block, turned so that the block leads.
    dealt = codes.select(F.col("bits").alias("node"), F.posexplode(F.array(*[turned(k) for k in range(blocks)])).alias("block", "code"))
    dealt = dealt.repartition(codes.count() * blocks // TASK_CODES + 1, "block", F.shiftrightunsigned("code", 64 - width))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = gather(batches)
        if not table:
            return
        node, block, code = (table[c].to_numpy() for c in ("node", "block", "code"))
        code = code.view(np.uint64)
        for k in range(blocks):
            own = np.flatnonzero(block == k)
            own = own[np.argsort(code[own])]
            group = np.arange(len(own))
            for i, j in trie_pairs(code[own], width, budget):
                join_groups(group, i, j)
            root = find_roots(group)
            hung = root != np.arange(len(own))
            yield pa.RecordBatch.from_arrays([pa.array(node[own[hung]]), pa.array(node[own[root[hung]]])], ["left", "right"])

    return dealt.mapInArrow(run, "left bigint, right bigint")


def find_roots(group: np.ndarray) -> np.ndarray:
    while True:
        above = group[group]
        if np.array_equal(above, group):
            return group
        group = above


def join_groups(group: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the groups of each pair in place; ``group`` points every item to a smaller one."""
    while len(left):
        group[:] = find_roots(group)
        a, b = group[left], group[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``text_hash``, ``bits`` and, of the document with the smallest id reachable
    over links, ``component_id`` and ``component_hash``."""
    marked = materialize(fingerprints(docs, shingle_words), "fingerprints")
    first = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_hash")
    codes = materialize(marked.groupBy("bits").agg(F.min(first).alias("first")), "codes")
    links = connected_components(near_links(codes, max_bits), "left", "right").withColumnRenamed("node", "bits")
    linked = codes.join(links, "bits", "left").select("bits", "first", F.coalesce("component", "bits").alias("component"))
    named = linked.drop("first").join(linked.groupBy("component").agg(F.min("first").alias("first")), "component")
    named = named.select("bits", F.col("first.doc_id").alias("component_id"), F.col("first.text_hash").alias("component_hash"))
    return marked.join(named, "bits").select("doc_id", "text_hash", "bits", "component_id", "component_hash")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest id of every group, with all its columns.

    Of rows that repeat a document one stays.
    """
    key = ["doc_id", "text_hash"]
    groups = materialize(near_duplicate_groups(docs, shingle_words, max_bits), "groups")
    stays = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_hash") == F.col("component_hash"))
    gone = materialize(groups.where(~stays).select(key).distinct(), "gone")
    repeated = materialize(groups.where(stays).groupBy(key).count().where("count > 1").select(key), "repeated")
    rows = identified(whole_rows(docs, "doc_id", "text"), "document")

    def having(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        keys = keys.toDF("key_id", "key_hash")
        same = F.col("doc_id").eqNullSafe(F.col("key_id")) & (F.col("text_hash") == F.col("key_hash"))
        return rows.join(F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys, same, how)

    kept = having(rows, gone, "left_anti")
    if not repeated.isEmpty():
        kept = having(kept, repeated, "left_anti").unionByName(having(kept, repeated, "left_semi").dropDuplicates(key))
    return kept.select("document.*")
