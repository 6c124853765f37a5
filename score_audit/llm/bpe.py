"""Byte-level BPE of whole texts, equal to what the tokenizer gives, long ones in parallel.

A text longer than ``LEAF`` characters is halved until the parts are shorter. The parts are
encoded by different tasks and joined again in pairs, as a tree. Where two parts meet, merges
may cross the cut, so the text around it is encoded anew, in a window that grows until its
outer ids agree with those on both sides; only then are the ids of the rest still right.

Parts too are encoded piece by piece: between a printed character and a space or line feed
the tokenizer always splits, so what lies between such places is encoded once and remembered.

Defined cases: NULL is an empty text, and an empty text has no ids; strings of special tokens
in a text give these tokens; rows that are equal in id and text give equal rows; columns
other than ``doc_id`` and ``text`` are left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from score_audit.llm import sequences as seq

# Characters that one task encodes at a time.
LEAF = 1 << 14
# Ids on each side of a cut that are encoded anew at first; half of them must agree. More than
# the characters of any special token, so that a cut inside of one is always seen.
WINDOW = 32
# Places where the tokenizer splits whatever stands around them.
SPLIT = re.compile(r"(?<=[!-~À-ÿ])(?=[ \n])")
# Pieces that a worker remembers, and the longest of them.
REMEMBERED, REMEMBERED_CHARS = 400_000, 64


class BytePairs(dict):
    """A tokenizer with its ids of pieces, as little-endian 32-bit numbers."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Byte-level vocabularies write printable bytes as themselves, others from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
        words = sorted((i, bytes(byte[c] for c in word)) for word, i in self.tokenizer.get_vocab().items())
        sizes = np.zeros(words[-1][0] + 1, np.int64)
        sizes[[i for i, _ in words]] = [len(w) for _, w in words]
        self.sizes, self.starts = sizes, np.cumsum(sizes) - sizes
        self.data = np.frombuffer(b"".join(w for _, w in words), np.uint8)

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()
        if len(piece) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, SPLIT.split(text))) if text else b""

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """Bytes of all ids, one after the other."""
        return self.data[seq.ranges(self.starts[ids], self.sizes[ids])]

    def _starts_character(self, ids: np.ndarray, at: int) -> bool:
        return at in (0, len(ids)) or self.data[self.starts[ids[at]]] & 0xC0 != 0x80

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of two texts together, from the ids of each."""
        size = WINDOW
        while True:
            a, b = max(0, len(left) - size), min(len(right), size)
            while not self._starts_character(left, a):
                a -= 1
            while not self._starts_character(right, b):
                b += 1
            text = self.decode(np.r_[left[a:], right[:b]]).tobytes().decode()
            middle = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
            half = size // 2
            before = a == 0 or np.array_equal(middle[:half], left[a : a + half])
            after = b == len(right) or np.array_equal(middle[-half:], right[b - half : b])
            if before and after:
                return np.r_[left[:a], middle, right[b:]]
            size *= 2

    def join_all(self, parts: list[np.ndarray]) -> np.ndarray:
        while len(parts) > 1:
            parts = [self.join(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        return parts[0]


@cache
def byte_pairs(path: str) -> BytePairs:
    """One tokenizer for each worker process."""
    return BytePairs(path)


def halves(text: str, leaf: int) -> list[str]:
    """The text in 2, 4, 8, ... parts of like size, none longer than ``leaf``."""
    parts = 1 << (-(-len(text) // leaf) - 1).bit_length()
    size = -(-len(text) // parts)
    return [text[i : i + size] for i in range(0, len(text), size)]


def encode_documents(docs: DataFrame, tokenizer: str, leaf: int = LEAF) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian 32-bit) of every document."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(tokenizer)
        for batch in batches:
            ids = pa.array([pairs.encode(text.as_py()) for text in batch["text"]], pa.binary())
            others = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in others), ids], [*others, "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, digest, text in zip(batch["doc_id"], batch["digest"], batch["text"], strict=True):
                parts = halves(text.as_py(), leaf)
                same = [pa.array([x.as_py()] * len(parts), x.type) for x in (doc_id, digest)]
                yield pa.RecordBatch.from_arrays([*same, pa.array(range(len(parts)), pa.int64()), pa.array(parts)], ["doc_id", "digest", "place", "text"])

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        ids = byte_pairs(tokenizer).join_all([np.frombuffer(part.as_py(), "<u4") for part in table["ids"]])
        return table.slice(0, 1).select(["doc_id", "copies"]).append_column("ids", pa.array([ids.astype("<u4").tobytes()], pa.binary()))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.length("text") > leaf
    short = texts.where(~is_long).mapInArrow(encode, "doc_id bigint, ids binary")
    parts = texts.where(is_long).withColumn("digest", F.md5("text")).mapInArrow(cut, "doc_id bigint, digest string, place bigint, text string")
    # One shuffle spreads the parts over tasks and joins those of repeated rows.
    parts = parts.groupBy("doc_id", "digest", "place", "text").agg(F.count(F.lit(1)).alias("copies"))
    encoded = parts.mapInArrow(encode, "doc_id bigint, digest string, place bigint, copies bigint, ids binary")
    joined = encoded.groupBy("doc_id", "digest").applyInArrow(join, "doc_id bigint, copies bigint, ids binary")
    again = joined.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("doc_id", "ids")
    return short.unionByName(again).select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), "ids")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``text``, decoded from ``ids``; bytes that are no UTF-8 give replacement marks."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(tokenizer)
        for batch in batches:
            data, bounds = seq.text_bytes(batch["ids"])
            texts = []
            for a, b in seq.chunks(bounds):
                ids = data[bounds[a] : bounds[b]].view("<u4")
                ends = np.r_[0, np.cumsum(pairs.sizes[ids])][(bounds[a : b + 1] - bounds[a]) // 4]
                texts += [t.as_py().decode(errors="replace") for t in seq.binary_array(pairs.decode(ids), np.diff(ends))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    own = ", ".join(f"`{name}` {kind}" for name, kind in encoded.dtypes if name != "text")
    return encoded.drop("text").mapInArrow(decode, f"{own}, text string")
