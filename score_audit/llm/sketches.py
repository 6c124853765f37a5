"""A count-min sketch of window anchors over all documents.

Each map task counts its anchors in a sparse sketch of two rows of cells; cells are merged
block by block in parallel. What is kept of the sum is one bit per cell: counted twice or
more. An anchor's count is never underestimated, so every window that repeats is let
through; the few others that are cost only work.

The merged bits are broadcast. Their number follows the input up to ``MAX_BITS`` (256 MB);
beyond, more windows pass the filter, and results stay the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from score_audit.llm.sequences import POSITION, mix

MIN_BITS, MAX_BITS = 1 << 20, 1 << 31
# Places in a block fit 16 bits.
BLOCK_BITS = 1 << 16


def anchor_values(anchors: np.ndarray) -> np.ndarray:
    """An anchor's hash without its position."""
    return mix(anchors | POSITION)


def cells(values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor's cell in each of the two rows; ``bits`` is a power of two."""
    half = np.uint64(bits // 2)
    return values % half, half + (values >> np.uint64(32)) % half


def sketch_bits(text_size: int) -> int:
    return min(MAX_BITS, max(MIN_BITS, 1 << int(text_size // 8).bit_length()))


class RepeatFilter:
    """Tells which anchors may occur more than once."""

    def __init__(self, bits: int, packed: bytes):
        self.bits, self.packed = bits, np.frombuffer(packed, np.uint8)

    def may_repeat(self, anchors: np.ndarray) -> np.ndarray:
        one, two = cells(anchor_values(anchors), self.bits)
        bit = lambda c: self.packed[c >> np.uint64(3)] >> (c & np.uint64(7)).astype(np.uint8) & 1
        return (bit(one) & bit(two)).astype(bool)


def count_anchors(docs: DataFrame, anchors_of: Callable[[pa.Array], Iterator[np.ndarray]], bits: int) -> RepeatFilter:
    """Sketch the anchors that ``anchors_of`` finds in the texts of ``docs``."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            for anchors in anchors_of(batch["text"]):
                found += [c.astype(np.uint32) for c in cells(anchor_values(anchors), bits)]
        if not found:
            return
        cell, count = np.unique(np.concatenate(found), return_counts=True)
        block = cell // BLOCK_BITS
        edges = np.r_[np.flatnonzero(np.r_[True, block[1:] != block[:-1]]), len(cell)]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            own, often = (cell[a:b] % BLOCK_BITS).astype("<u2"), count[a:b] > 1
            parts = [[int(block[a])], [own[~often].tobytes()], [own[often].tobytes()]]
            yield pa.RecordBatch.from_arrays([pa.array(p, k) for p, k in zip(parts, (pa.int32(), pa.binary(), pa.binary()), strict=True)], ["block", "once", "often"])

    def merge(table: pa.Table) -> pa.Table:
        counts = np.zeros(BLOCK_BITS, np.uint32)
        for once, often in zip(table["once"], table["often"], strict=True):
            counts[np.frombuffer(once.as_py(), "<u2")] += 1
            counts[np.frombuffer(often.as_py(), "<u2")] += 2
        packed = np.packbits(counts > 1, bitorder="little").tobytes()
        return pa.table({"block": table["block"][:1], "bits": pa.array([packed], pa.binary())})

    sparse = docs.select("text").mapInArrow(partial, "block int, once binary, often binary")
    merged = sparse.groupBy("block").applyInArrow(merge, "block int, bits binary")
    packed = bytearray(bits // 8)
    for row in merged.toLocalIterator():
        at = row["block"] * BLOCK_BITS // 8
        packed[at : at + BLOCK_BITS // 8] = row["bits"]
    return RepeatFilter(bits, bytes(packed))


def text_size(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
