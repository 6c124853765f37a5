"""Whole texts as number sequences: buffers, words, rolling hashes and window anchors.

Works on Arrow text columns without a Python object per word. Documents lie side by side
in one array; ``bounds`` holds where each starts, and the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text worked on at once; a longer document is taken whole.
CHUNK = 1 << 19
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
SOLID = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# Low bits of an anchor hold its position, so that of equal hashes the last wins.
POSITION = np.uint64((1 << 26) - 1)

_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, CHUNK + 1), base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        _powers[int(base)] = known
    return known[:n]


def gather(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    """All rows of a partition; None if it has none."""
    some = [b for b in batches if b.num_rows]
    return pa.Table.from_batches(some) if some else None


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and their bounds; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    texts = pc.fill_null(pc.cast(column, pa.large_binary()), b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.r_[0, np.cumsum(sizes)].astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.binary())


def chunks(bounds: np.ndarray, limit: int = CHUNK) -> Iterator[tuple[int, int]]:
    """Ranges of documents of about ``limit`` bytes each."""
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield first, last
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread a hash over all its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of spans of a sequence, equal for equal spans: polynomials from running sums."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(values) + 1)[starts])


def rolling(values: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` values."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    return mix((sums[n:] - sums[:-n]) * powers(INVERSE, len(values) + 1)[: max(0, len(values) - n + 1)])


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the bounds of the documents in words."""
    solid = SOLID[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = solid[:-1], solid[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    before[inner], after[inner - 1] = False, False
    starts, ends = np.flatnonzero(solid & ~before), np.flatnonzero(solid & ~after) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def window_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Starts of all windows that lie within one document."""
    n = int(bounds[-1])
    limit = np.repeat(bounds[1:], np.diff(bounds))
    return np.flatnonzero(np.arange(n) + length <= limit)


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        x, span = np.minimum(x[:-span], x[span:]), 2 * span
    return np.minimum(x[: len(x) - (width - span)], x[width - span :]) if span < width else x


def window_anchors(values: np.ndarray, starts: np.ndarray, length: int, gram: int) -> np.ndarray:
    """For each window, its smallest run of ``gram`` values: hash above, position below.

    The choice depends on the window alone, so equal windows have equal hashes there, and
    neighbouring windows mostly share one anchor.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    runs = rolling(values, gram)
    placed = (runs & ~POSITION) | (POSITION - np.arange(len(runs), dtype=np.uint64) % (POSITION + np.uint64(1)))
    return sliding_min(placed, length - gram + 1)[starts]


def anchor_runs(anchors: np.ndarray) -> np.ndarray:
    """Where in the list of windows each new anchor begins."""
    return np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]]) if len(anchors) else np.zeros(0, np.int64)


def contains(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values stand in a sorted array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values
