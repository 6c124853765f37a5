"""Packing tokenized documents into training sequences with little padding.

Documents are cut at the full context; what is left of each is routed to the shortest
context tier it fits (4096, 2048, 1024 or 512 tokens). Tiers are packed from the longest
down: a window opens with the longest piece left and is filled by the longest that fit its
gap, so mostly from shorter tiers. What no piece fits is filled by the start of one that is
cut there, whose rest waits for a window of its own. So every window is full but the last
of a packing group, which is padded to the full context. Last, windows of each size are dealt
into step groups of as many tokens and like attention cost, so that a training step has
sequences of one size and none waits for one full of long documents.

Pieces are spread by hash over packing groups of about ``GROUP_BYTES`` of text, each a
small task of its own.

Defined cases: NULL and empty texts are documents of the end mark alone; rows that repeat
a document id are packed as documents of their own; an empty table gives no sequences.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from score_audit.llm.sequences import binary_array, ranges, text_bytes

CONTEXT = 4096
# Window sizes: the context, its half, its quarter and its eighth.
TIERS = 4
END_ID = 2
GROUP_BYTES = 8 << 20
# Full contexts in a step group; of shorter windows it has as many more.
STEP_SEQUENCES = 64
# Words and pieces whose ids a worker remembers.
REMEMBERED = 400_000
LETTERS = "a-zß-öø-ÿ"
# What the tokenizer's split pattern gives on words of plain characters.
SIMPLE_WORD = re.compile(rf"[!-@\[-~{LETTERS}]+")
SPLIT = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9]|[^{LETTERS}0-9]+")

PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"


class Pieces(dict):
    """Ids of the letter and punctuation runs inside words, as the tokenizer's model gives them."""

    def __init__(self, tokenizer: Tokenizer):
        self.model = tokenizer.model
        plain = [chr(c) for c in range(33, 256) if SIMPLE_WORD.fullmatch(chr(c))]
        self.letters = str.maketrans({c: tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in plain})

    def __missing__(self, piece: str) -> bytes:
        ids = np.array([t.id for t in self.model.tokenize(piece.translate(self.letters))], "<u4").tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        self[piece] = ids
        return ids


class WordIds(dict):
    """Ids of words as little-endian 32-bit numbers, for a tokenizer with lower-case words
    that drops white space and so treats each word alone.

    Encoding distinct words once is many times faster than encoding whole texts.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.pieces = Pieces(self.tokenizer)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        lowered = text.lower()
        if SIMPLE_WORD.fullmatch(lowered) and "<|" not in text:
            ids = b"".join([self.pieces[p] for p in SPLIT.findall(lowered)])
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        # Special tokens are matched before lower-casing, so texts that may have one keep their case.
        words = text.split() if b"<|" in text else text.lower().split()
        return b"".join(map(self.__getitem__, words))


_loaded: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """The tokenizer at ``path``, loaded once per worker process."""
    if path not in _loaded:
        _loaded[path] = WordIds(path)
    return _loaded[path]


def tokenize(docs: DataFrame, tokenizer: str, context: int = CONTEXT, end_id: int = END_ID) -> DataFrame:
    """Every document's ids and an end mark, cut into pieces of at most ``context`` ids."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(tokenizer)
        for whole in batches:
            for i in range(0, whole.num_rows, 256):
                batch = whole.slice(i, 256)
                rows = []
                for doc_id, text in zip(batch["doc_id"].to_pylist(), pc.cast(batch["text"], pa.binary()), strict=True):
                    ids = known.encode(text.as_py() or b"") + end
                    rows += [(doc_id, at // 4, min(context, (len(ids) - at) // 4), len(ids) // 4, ids[at : at + 4 * context]) for at in range(0, len(ids), 4 * context)]
                kinds = [pa.int64()] * 4 + [pa.binary()]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PIECES)


def fill_windows(lengths: np.ndarray, context: int = CONTEXT) -> tuple[np.ndarray, np.ndarray]:
    """Parts of the pieces in windows, and the size of each window.

    A part has five numbers: its piece, where it starts there, its length, window and offset.
    """
    tiers = sorted({max(1, context >> k) for k in range(TIERS)})
    left = sorted((int(length), i, 0) for i, length in enumerate(lengths))
    parts, sizes = [], []
    while left:
        size, used = tiers[bisect_left(tiers, left[-1][0])], 0
        while left and used < size:
            # The longest piece that fits; if none does, index -1 is the longest of all, to be cut.
            length, piece, start = left.pop(bisect_left(left, (size - used + 1,)) - 1)
            own = min(length, size - used)
            if own < length:
                insort(left, (length - own, piece, start + own))
            parts.append((piece, start, own, len(sizes), used))
            used += own
        sizes.append(size if used == size else context)
    return np.array(parts, np.int64).reshape(-1, 5), np.array(sizes, np.int64)


def balance_steps(window: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, tokens: int = STEP_SEQUENCES * CONTEXT) -> np.ndarray:
    """Step group of each window: windows of one size, at most ``tokens`` in all, dealt back
    and forth from the costliest down."""
    cost = np.bincount(window, np.square(lengths.astype(np.float64)))
    step, used = np.empty(len(cost), np.int64), 0
    for size in np.unique(sizes)[::-1].tolist():
        own = np.flatnonzero(sizes == size)
        steps = -(-len(own) // max(1, tokens // size))
        turn, place = np.divmod(np.arange(len(own)), steps)
        step[own[np.argsort(-cost[own], kind="stable")]] = used + np.where(turn % 2 == 0, place, steps - 1 - place)
        used += steps
    return step


def pack(pieces: DataFrame, groups: int, context: int = CONTEXT) -> DataFrame:
    """Cut pieces of at most ``context`` ids to fill windows, and add ``sequence_id``,
    ``sequence_size`` (its window's), ``offset`` and ``step_group``."""

    def run(table: pa.Table) -> pa.Table:
        # A fixed order makes reruns agree.
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("ids", "ascending")])
        group = table["packing_group"][0].as_py()
        parts, sizes = fill_windows(table["length"].to_numpy(), context)
        piece, start, length, window, offset = parts.T
        step = balance_steps(window, length, sizes, STEP_SEQUENCES * context)[window]
        data, bounds = text_bytes(table["ids"])
        ids = binary_array(data[ranges(bounds[piece] + 4 * start, 4 * length)], 4 * length)
        columns = {
            "doc_id": table["doc_id"].take(pa.array(piece)),
            "start": table["start"].to_numpy()[piece] + start,
            "length": length,
            "doc_tokens": table["doc_tokens"].to_numpy()[piece],
            "ids": ids,
            "sequence_id": (group << 32) + window,
            "sequence_size": sizes[window],
            "offset": offset,
            "step_group": (group << 32) + step,
        }
        return pa.table(columns)

    # The length spreads the copies of a repeated document; equal pieces of copies may meet.
    dealt = pieces.withColumn("packing_group", F.pmod(F.xxhash64("doc_id", "start", "length"), F.lit(groups)))
    return dealt.groupBy("packing_group").applyInArrow(run, f"{PIECES}, sequence_id bigint, sequence_size bigint, offset bigint, step_group bigint")


def packing_groups(docs: DataFrame) -> int:
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return int(size // GROUP_BYTES) + 1


def pack_documents(docs: DataFrame, tokenizer: str, context: int = CONTEXT, end_id: int = END_ID) -> DataFrame:
    """Tokenize and pack: one row per piece, with its ids and its place."""
    return pack(tokenize(docs, tokenizer, context, end_id), packing_groups(docs), context)
