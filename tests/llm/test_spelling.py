"""Spelling variants against comparing all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from score_audit.llm import spelling


def edits(word: str, letters: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    one = {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}
    return one - {word}


def expected(counts: Counter) -> list[tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    letters = "".join(sorted(set("".join(words))))
    near = {w: sorted(edits(w, letters) & words.keys(), key=lambda v: (-words[v], v)) for w in words}
    form = {w: v[0] if v and words[v[0]] >= 5 * words[w] else None for w, v in near.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), words[w], len(near[w]), words.get(form[w], 0)) for w in words)


@pytest.mark.parametrize("index_words", [1 << 14, 8])
def test_variants_are_those_of_all_pairs(spark, index_words):
    rng = random.Random(4)
    counts = Counter()
    for stem in ["banana", "aaaaaa", "gründen", "letters", "sixsix", "ÿÀabcd"]:
        words = {stem}
        for uses in (3000, 500, 60, 12, 5, 4):
            words = {w for v in words for w in rng.sample(sorted(edits(v, "abnü")), 3)} | {stem}
            counts.update({w: uses for w in words if w not in counts})
    counts.update({"short": 50, "x" * 3000: 9, "x" * 3001: 80, "x" * 3002: 900})
    rows = spark.createDataFrame([(w, n, "clash") for w, n in counts.items()], "word string, n int, form string")
    occurrences = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "n")))
    got = spelling.spelling_variants(occurrences, index_words=index_words).collect()
    want = expected(counts)
    assert sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in got) == want
    assert any(len({r[1], r[2], r[0]}) == 3 for r in want)


def test_letter_words(docs, rows):
    got = {r.doc_id: r.words for r in docs.select("doc_id", spelling.letter_words(F.col("text")).alias("words")).collect()}
    lower = str.maketrans({c: chr(c + 32) for c in range(65, 91)})
    assert got == {i: [w.translate(lower) for w in re.findall(r"[A-Za-zÀ-ÿ]+", t or "")] for i, t, *_ in rows}


def test_no_words(spark):
    words = spark.createDataFrame([(None,), ("",), ("seldom",)], "word string")
    assert spelling.spelling_variants(words).count() == 0
