"""Phrase collocations against counting everything in one place."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from score_audit.llm import jobs, phrases

LOWER = {c: c + 32 for c in range(65, 91)}


def counted(rows) -> dict[str, Counter]:
    counts: dict[str, Counter] = {}
    for text, lang in rows:
        own = counts.setdefault("und" if lang is None else lang, Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            own.update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    return counts


def expected(rows, min_count: int, top: int) -> list[tuple]:
    result = []
    for lang, f in counted(rows).items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inner = Counter()
        for p, a in often.items():
            for q in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                inner[q] = max(inner[q], a)
        found = []
        for p, a in often.items():
            if not inner[p] or 100 * inner[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        result += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def texts():
    """Invented sentences in which some words like to stand together."""
    rng = random.Random(11)
    words = ["The", "old", "Mill", "é", "stream", "x-1", "ran", "dry", "İ", "ÄB"] + [f"w{i}" for i in range(40)]
    fixed = ["by and large", "new york city hall", "york city", "of  the\told", "ad hoc"]
    sentence = lambda: " ".join(rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randint(1, 9)))
    rows = [("".join(sentence() + rng.choice([". ", ",", "\n", "!?", "\r\n", " "]) for _ in range(20)), rng.choice(["en", "de", None, "und"])) for _ in range(300)]
    return rows + [(None, "en"), ("", "fr"), (" .,\t", "fr"), ("a", None), ("long " * 3000, "en"), ("x" * 9000, "en")]


@pytest.mark.parametrize("part_bytes, top", [(64 << 20, 2000), (20_000, 15)])
def test_equals_counting_all_phrases(spark, texts, part_bytes, top, monkeypatch):
    monkeypatch.setattr(phrases, "BATCH_BYTES", 30_000)
    df = spark.createDataFrame([(*r, "clash") for r in texts], "text string, lang string, phrase string").repartition(5)
    got = phrases.collocations(df, min_count=30, top=top, part_bytes=part_bytes)
    assert sorted(map(tuple, got.collect())) == expected(texts, 30, top)


@pytest.mark.parametrize("capacity", [3, 40, 400])
def test_summaries_keep_every_frequent_key(capacity):
    rng = np.random.default_rng(8)
    keys = np.r_[np.repeat(np.arange(5), 10), rng.integers(5, 400, 350)].astype(np.uint32)
    rng.shuffle(keys)
    summary = phrases.Summary(capacity, 10)
    for some in np.array_split(keys, 20):
        summary.add(*np.unique(some, return_counts=True))
    often = np.flatnonzero(np.bincount(keys) >= 10)
    assert set(often) <= set(summary.frequent().tolist())
    # More counters than uses per threshold suffice without going over the capacity.
    assert capacity == 3 or len(summary.keys) <= capacity


def test_empty_table(empty):
    assert phrases.collocations(empty).count() == 0


def test_returned_columns(spark, tmp_path, texts):
    spark.createDataFrame(texts, "text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.phrase_collocations(spark, str(tmp_path))
    assert [f.dataType.simpleString() for f in got.schema] == ["string", "bigint", "string", *["bigint"] * 5]
    assert sorted(map(tuple, got.collect())) == expected(texts, 30, 2000)
