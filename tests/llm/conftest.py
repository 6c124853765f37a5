"""Small documents for the text operations, with odd ones among them."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sample_rows() -> list[tuple]:
    """Invented word salad: copies, near copies, shared passages, and texts that are NULL,
    empty, blank, one long word or full of separators."""
    rng = random.Random(7)
    vocabulary = ["the", "of", "and"] + ["".join(rng.choices("abdeghilmnorstuü", k=rng.randint(2, 8))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    shared = prose(60)
    texts = [prose(rng.randint(1, 200)) for _ in range(40)]
    texts += [f"{prose(20)}\n{shared} {prose(20)}" for _ in range(6)]
    texts += [texts[3], texts[3], texts[5] + " end", "a b " * 40, "x" * 5000, "", None, " \n\t ", "\0" * 70, "Don't 12 😀 ½ <|endoftext|> É"]
    return [(i, t, ("en", None)[i % 9 == 0], ("web", "books", None)[i % 3], None) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def rows():
    return sample_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
