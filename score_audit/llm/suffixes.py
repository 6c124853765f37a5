"""Exact removal of repeated byte strings with a logarithmic family of suffix arrays.

A byte goes if it lies in a string of ``length`` bytes that also starts in a document with
a smaller id. Every such string has an anchor, a short run of bytes chosen by the string
alone, and the strings sharing an anchor lie in one stretch of text around it.

Copies of a whole text are found first, by its digest; the ones with larger ids are gone at
once and take no part in what follows, so no group of copies is a hot key.

1. A count-min sketch over the other documents tells which anchors may occur twice (see
   ``sketches``); only stretches around these can matter, usually a small part of the text.
2. Documents are dealt into batches. Each batch sends every such stretch once, for the
   smallest id that has it; for all others it is a repeat. So a passage that a third of all
   documents share sends one row a batch.
3. Stretches are dealt to tasks by anchor, so equal strings always meet. Copies of a whole
   stretch are settled at once: all but the one with the smallest id are repeats.
4. The others enter an index in the order of their ids, batch by batch. A new batch gets a
   suffix array, is matched with itself and with each level of the index, and becomes a
   level; levels of like size merge, so there are only logarithmically many.
5. Documents get their repeated strings back and drop the bytes these cover.

Suffixes are ordered by their first ``length`` bytes, all that a match needs; stretches of one
batch are told apart by 64-bit hashes. Defined cases:
NULL and empty texts have no bytes; documents without an id come last; rows that share an id
are one source, not repeats of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from score_audit.llm import sequences as seq
from score_audit.llm.sketches import count_anchors, sketch_bits, text_size
from score_audit.llm.substrings import covered, deal_documents
from score_audit.operators.joins import MAX_BROADCAST_KEYS
from score_audit.sources.storage import materialize

MATCH_BYTES = 50
# Shorter anchors repeat by chance in ordinary text; longer ones are more numerous.
ANCHOR_BYTES = 20
# A stretch has a string for each place of its anchor, and one bit of 64 for each.
MAX_MATCH_BYTES = ANCHOR_BYTES + 63
# Suffixes that enter the index together.
BATCH_SUFFIXES = 1 << 16
# Text per index: tasks hold the suffixes of a small share of the documents.
PART_BYTES = 4 << 20
NO_ID = np.iinfo(np.int64).max


class SuffixIndex:
    """Suffix arrays of doubling sizes over strings with the id of their document.

    Batches must arrive in ascending order of their ids.
    """

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, suffixes: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Index a batch; tells which of its suffixes also stand in a smaller id."""
        order = np.lexsort((ids, suffixes))
        own = suffixes[order]
        first = np.r_[True, own[1:] != own[:-1]]
        group = np.cumsum(first) - 1
        keys, least = own[first], ids[order][first]
        for level, held in self.levels:
            at = np.minimum(np.searchsorted(level, keys), len(level) - 1)
            least = np.where(level[at] == keys, np.minimum(least, held[at]), least)
        repeated = np.empty(len(ids), bool)
        repeated[order] = least[group] < ids[order]
        self._insert(keys, least)
        return repeated

    def _insert(self, keys: np.ndarray, ids: np.ndarray) -> None:
        while self.levels and len(self.levels[-1][0]) <= 2 * len(keys):
            other, held = self.levels.pop()
            keys, ids = np.concatenate([other, keys]), np.concatenate([held, ids])
            # Both parts are sorted; a stable sort merges them, older and so smaller ids first.
            order = np.argsort(keys, kind="stable")
            keys, ids = keys[order], ids[order]
            first = np.r_[True, keys[1:] != keys[:-1]]
            keys, ids = keys[first], ids[first]
        self.levels.append((keys, ids))


class ByteAnchors:
    """Anchors of a range of documents and the windows that chose each."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, length: int):
        self.data, self.bounds, self.length = data, bounds, length
        self.codes = seq.BYTE_CODES[data]
        windows = seq.window_starts(bounds, length)
        anchors = seq.window_anchors(self.codes, windows, length, ANCHOR_BYTES)
        runs = seq.anchor_runs(anchors)
        self.anchors, self.first = anchors[runs], windows[runs]
        self.count = np.diff(np.r_[runs, len(windows)])

    def hashes(self, some: np.ndarray) -> np.ndarray:
        """Hashes of the chosen stretches, as signed numbers."""
        first = self.first[some]
        return seq.span_hashes(self.codes, first, first + self.count[some] + self.length - 1).view(np.int64)

    def documents(self, some: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, self.first[some], "right") - 1


def byte_anchors(texts: pa.Array, length: int) -> Iterator[ByteAnchors]:
    data, bounds = seq.text_bytes(texts)
    for a, b in seq.chunks(bounds):
        yield ByteAnchors(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a], length)


def sent_once(table: pa.Table) -> pa.Table:
    """One row per stretch, for the smallest id that has it; ``shared`` if others have it too."""
    ids, hashes = table["doc_id"].to_numpy(), table["hash"].to_numpy()
    order = np.lexsort((ids, hashes))
    first = np.flatnonzero(np.r_[True, hashes[order[1:]] != hashes[order[:-1]]]) if len(order) else order
    last = np.r_[first[1:], len(order)] - 1
    return table.take(pa.array(order[first])).append_column("shared", pa.array(ids[order[first]] < ids[order[last]]))


def settle(stretches: pa.ChunkedArray, ids: np.ndarray, length: int) -> np.ndarray:
    """For each stretch, a mask of its strings that also stand in a smaller id."""
    distinct = stretches.combine_chunks().dictionary_encode()
    code = distinct.indices.to_numpy(zero_copy_only=False)
    data, bounds = seq.text_bytes(distinct.dictionary)
    least = np.full(len(bounds) - 1, NO_ID)
    np.minimum.at(least, code, ids)
    order = np.argsort(least, kind="stable")
    strings = np.diff(bounds) - length + 1
    masks = np.zeros(len(least), np.uint64)
    suffixes = np.ndarray(max(0, len(data) - length + 1), f"S{length}", data.tobytes(), strides=(1,))
    index, total = SuffixIndex(), np.cumsum(strings[order])
    cuts = np.r_[np.searchsorted(total, np.arange(0, total[-1], BATCH_SUFFIXES)), len(order)]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        some = order[a:b]
        if len(some):
            repeated = index.add(suffixes[seq.ranges(bounds[some], strings[some])], np.repeat(least[some], strings[some]))
            bits = repeated.astype(np.uint64) << seq.ranges(np.zeros(len(some), np.int64), strings[some]).astype(np.uint64)
            masks[some] = np.bitwise_or.reduceat(bits, np.cumsum(strings[some]) - strings[some])
    whole = (np.uint64(1) << strings.astype(np.uint64)) - np.uint64(1)
    return np.where(ids > least[code], whole[code], masks[code])


def split_copies(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents whose text a smaller id has as well, and all others."""
    marked = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("_hash"))
    digests = materialize(marked.select("doc_id", "_hash", F.md5("text").alias("_digest")), "digests")
    least = digests.groupBy("_digest").agg(F.min("doc_id").alias("_least"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    copies = materialize(digests.join(least, "_digest").where("doc_id > _least").select("doc_id", "_hash").distinct(), "copies")
    if copies.count() <= MAX_BROADCAST_KEYS:
        copies = F.broadcast(copies)
    on = ["doc_id", "_hash"]
    return marked.join(copies, on, "left_semi").drop("_hash"), marked.join(copies, on, "left_anti").drop("_hash")


def remove_repeated_strings(docs: DataFrame, length: int = MATCH_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (the
    other bytes) of every document."""
    if not ANCHOR_BYTES <= length <= MAX_MATCH_BYTES:
        raise ValueError(f"length must be between {ANCHOR_BYTES} and {MAX_MATCH_BYTES} bytes")
    copies, docs = split_copies(docs)
    size = text_size(docs)
    sampled = lambda texts: (part.anchors for part in byte_anchors(texts, length))
    # Bytes have several times as many anchors as words.
    repeats = docs.sparkSession.sparkContext.broadcast(count_anchors(docs, sampled, sketch_bits(4 * size)))
    dealt = deal_documents(docs, size)

    def send(table: pa.Table) -> pa.Table:
        ids = pc.fill_null(table["doc_id"], NO_ID).to_numpy()
        documents, parts = 0, []
        for part in byte_anchors(table["text"], length):
            some = np.flatnonzero(repeats.value.may_repeat(part.anchors))
            first, sizes = part.first[some], part.count[some] + length - 1
            stretches = seq.binary_array(part.data[seq.ranges(first, sizes)], sizes)
            anchor = (part.anchors[some] | seq.POSITION).view(np.int64)
            own = ids[documents + part.documents(some)]
            parts.append(pa.table({"anchor": anchor, "hash": part.hashes(some), "doc_id": own, "stretch": stretches}))
            documents += len(part.bounds) - 1
        sent = sent_once(pa.concat_tables(parts))
        return sent.append_column("batch", pa.array(np.full(len(sent), table["batch"][0].as_py())))

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = seq.gather(batches)
        if not table:
            return
        masks = settle(table["stretch"], table["doc_id"].to_numpy(), length)
        some = np.flatnonzero((masks > 0) | table["shared"].to_numpy())
        columns = [*(table[c].to_numpy()[some] for c in ("batch", "hash", "doc_id")), masks[some].view(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["batch", "hash", "doc_id", "mask"])

    def remove(table: pa.Table, replies: pa.Table) -> pa.Table:
        ids = pc.fill_null(table["doc_id"], NO_ID).to_numpy()
        replies = replies.sort_by("hash")
        hashes, least = replies["hash"].to_numpy(), replies["doc_id"].to_numpy()
        masks = replies["mask"].to_numpy().view(np.uint64)
        documents, rows = 0, []
        for part in byte_anchors(table["text"], length):
            some = np.flatnonzero(repeats.value.may_repeat(part.anchors))
            hashed = part.hashes(some)
            known = seq.contains(hashes, hashed)
            some, at = some[known], np.searchsorted(hashes, hashed[known])
            whole = (np.uint64(1) << part.count[some].astype(np.uint64)) - np.uint64(1)
            mask = np.where(ids[documents + part.documents(some)] > least[at], whole, masks[at])
            bits = np.unpackbits(mask.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            at, k = np.nonzero(bits)
            gone = covered(len(part.data), part.first[some[at]] + k, length)
            documents += len(part.bounds) - 1
            for lo, hi in zip(part.bounds[:-1], part.bounds[1:], strict=True):
                g = gone[lo:hi]
                spans = int(np.count_nonzero(g[1:] & ~g[:-1])) + int(len(g) > 0 and g[0])
                rows.append((hi - lo, int(np.count_nonzero(g)), spans, part.data[lo:hi][~g].tobytes()))
        columns = list(zip(*rows, strict=True))
        names = ("n_bytes", "n_removed", "n_spans")
        return pa.table({"doc_id": table["doc_id"], **{n: pa.array(c, pa.int64()) for n, c in zip(names, columns, strict=False)}, "kept": pa.array(columns[3], pa.binary())})

    sent = dealt.groupBy("batch").applyInArrow(send, "anchor bigint, hash bigint, doc_id bigint, stretch binary, shared boolean, batch bigint")
    replies = sent.repartition(size // PART_BYTES + 1, "anchor").mapInArrow(resolve, "batch bigint, hash bigint, doc_id bigint, mask bigint")
    out = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    left = dealt.groupBy("batch").cogroup(replies.groupBy("batch")).applyInArrow(remove, out)
    n, whole = F.octet_length("text").cast("long"), F.octet_length("text") >= length
    return left.unionByName(
        copies.select(
            "doc_id",
            n.alias("n_bytes"),
            F.when(whole, n).otherwise(0).alias("n_removed"),
            whole.cast("long").alias("n_spans"),
            F.when(whole, F.lit("")).otherwise(F.col("text")).cast("binary").alias("kept"),
        )
    )
