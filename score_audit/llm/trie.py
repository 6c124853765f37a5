"""A compact trie of word pairs: Elias-Fano pointers and quantised probabilities.

The levels lie one after the other in a single buffer, opened in place from any memory map.
The first level holds the sorted context words; a monotone list of pointers tells where
each context's successors begin in the second. A pair is found by searching its successor
within the range of its context only.
"""

from __future__ import annotations

import mmap

import numpy as np

# A probability is kept as two bytes: its logarithm in steps of 1/256 bit, which reaches down
# to 2^-255, below one use in any corpus. Code 0 is none.
STEPS = 256.0


def quantise(p: np.ndarray) -> np.ndarray:
    """Codes of probabilities, rounded down so that a context's never add up to more than 1."""
    with np.errstate(divide="ignore"):
        return np.where(p > 0, np.clip(np.ceil(-np.log2(p) * STEPS) + 1, 1, 65535), 0).astype("<u2")


# Pairs looked up at a time: each takes some hundred bytes meanwhile.
AT_ONCE = 1 << 16

PROBABILITIES = np.r_[0.0, 2.0 ** (-np.arange(65535) / STEPS)]


class EliasFano:
    """A monotone list in about two bits a value plus the low bits of each."""

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.n, self.low_bits, self.low, self.high = n, low_bits, low, high
        self.ones = np.cumsum(np.bitwise_count(high), dtype=np.int64)

    @staticmethod
    def encode(values: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
        n, top = len(values), int(values[-1]) + 1
        low_bits = max(0, (top // n).bit_length() - 1)
        low = (values[:, None] >> np.arange(low_bits)) & 1
        high = np.zeros((top >> low_bits) + n + 1, np.uint8)
        high[(values >> low_bits) + np.arange(n)] = 1
        return low_bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little"), np.packbits(high, bitorder="little")

    def get(self, i: np.ndarray) -> np.ndarray:
        byte = np.searchsorted(self.ones, i, "right")
        left = i - np.where(byte > 0, self.ones[np.maximum(byte - 1, 0)], 0)
        bits = np.unpackbits(self.high[byte][:, None], axis=1, bitorder="little")
        place = np.argmax(np.cumsum(bits, axis=1) > left[:, None], axis=1)
        value = (8 * byte + place - i) << self.low_bits
        for k in range(self.low_bits):
            at = i * self.low_bits + k
            value |= (self.low[at >> 3].astype(np.int64) >> (at & 7) & 1) << k
        return value


class PairTrie:
    """Contexts, pointers, successors and probability codes in one memory map."""

    def __init__(self, buffer: mmap.mmap | memoryview):
        head = np.frombuffer(buffer, np.int64, 6)
        self.parts, at = [], 48
        for size, kind in zip(head[1:], (np.uint64, np.uint8, np.uint8, np.uint32, np.uint16), strict=True):
            self.parts.append(np.frombuffer(buffer, kind, int(size), at))
            at += -(-int(size) * np.dtype(kind).itemsize // 8) * 8
        self.words, low, high, self.successors, self.codes = self.parts
        self.pointers = EliasFano(len(self.words) + 1, int(head[0]), low, high)

    @staticmethod
    def build(words: np.ndarray, starts: np.ndarray, successors: np.ndarray, p: np.ndarray) -> PairTrie:
        """``starts`` has one more value than ``words``; successors are sorted per word."""
        low_bits, low, high = EliasFano.encode(starts)
        parts = [words.astype(np.uint64), low, high, successors.astype(np.uint32), quantise(p)]
        padded = [x.tobytes().ljust(-(-x.nbytes // 8) * 8, b"\0") for x in parts]
        levels = mmap.mmap(-1, 48 + sum(map(len, padded)))
        levels.write(np.array([low_bits, *map(len, parts)], np.int64).tobytes() + b"".join(padded))
        return PairTrie(levels)

    def probability_codes(self, contexts: np.ndarray, successors: np.ndarray) -> np.ndarray:
        """Codes of pairs of a context's index and a successor; 0 for unknown pairs."""
        codes = np.zeros(len(contexts), "<u2")
        for a in range(0, len(contexts), AT_ONCE):
            codes[a : a + AT_ONCE] = self._codes(contexts[a : a + AT_ONCE].astype(np.int64), successors[a : a + AT_ONCE])
        return codes

    def _codes(self, contexts: np.ndarray, successors: np.ndarray) -> np.ndarray:
        lo, end = self.pointers.get(contexts), self.pointers.get(contexts + 1)
        hi = end.copy()
        if not len(self.successors):
            return np.zeros(len(contexts), np.uint16)
        while (open_ := lo < hi).any():
            middle = (lo + hi) // 2
            below = open_ & (self.successors[np.minimum(middle, len(self.successors) - 1)] < successors)
            lo, hi = np.where(below, middle + 1, lo), np.where(open_ & ~below, middle, hi)
        at = np.minimum(lo, len(self.successors) - 1)
        return np.where((lo < end) & (self.successors[at] == successors), self.codes[at], 0).astype("<u2")
