"""Byte-level BPE against the tokenizer itself."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from score_audit.llm import bpe, jobs

PATH = jobs.tokenizer_path("byte_bpe_50k.json")
PAIRS = bpe.byte_pairs(PATH)
# Fragments around which the tokenizer splits in different ways.
FRAGMENTS = [" ", "  ", "\n", "\t", "\r\n", " ", " ", "'", "'re", "'ll", "don't", "!'", "a", "ing", "xxxx", "0123", "é", "ß", "😀", "漢字", "\0", "<|endoftext|>", "<|endof", "text|>", "½", "٣", "́"]
TEXTS = st.lists(st.one_of(st.sampled_from(FRAGMENTS), st.text(max_size=4)), max_size=60).map("".join)


def ids_of(text: str) -> list[int]:
    return PAIRS.tokenizer.encode(text, add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(TEXTS, st.integers(1, 40))
def test_joined_parts_equal_the_whole(text, leaf):
    parts = [np.frombuffer(PAIRS.encode(part), "<u4") for part in bpe.halves(text, leaf)] if text else [np.zeros(0, "<u4")]
    ids = PAIRS.join_all(parts)
    assert ids.tolist() == ids_of(text)
    assert PAIRS.decode(ids).tobytes().decode() == text


@pytest.mark.parametrize("text", ["x" * 5000, "ab" * 3000, " " * 4000, "\n" * 999 + "y", "'" * 3000, "-=" * 2000, "7" * 3000, "the" * 2000, "😀" * 800, "don't" * 900, " \n" * 2000])
def test_long_runs_without_a_split(text):
    for leaf in (700, 1001):
        assert PAIRS.join_all([np.frombuffer(PAIRS.encode(p), "<u4") for p in bpe.halves(text, leaf)]).tolist() == ids_of(text)


def test_every_document_round_trips(docs, rows):
    texts = [(i, text or "") for i, text, *_ in rows]
    want = sorted((i, np.array(ids_of(t), "<u4").tobytes(), t) for i, t in texts)
    encoded = bpe.encode_documents(docs, PATH, leaf=50)
    got = sorted((r.doc_id, bytes(r.ids), r.text) for r in bpe.decode_documents(encoded, PATH).collect())
    assert got == want
    assert all(r.n_tokens * 4 == len(r.ids) for r in encoded.collect())


def test_repeated_rows_and_missing_ids(spark):
    rows = [(None, "word " * 30), (None, "word " * 30), (1, None), (1, "word " * 30), (1, "other " * 30)]
    odd = spark.createDataFrame([(*r, "clash", "clash") for r in rows], "doc_id int, text string, ids string, place string")
    got = bpe.encode_documents(odd, PATH, leaf=40).collect()
    assert sorted((r.doc_id or 0, bytes(r.ids)) for r in got) == sorted((i or 0, np.array(ids_of(t or ""), "<u4").tobytes()) for i, t in rows)


def test_empty_table(empty):
    assert bpe.decode_documents(bpe.encode_documents(empty, PATH), PATH).count() == 0


def test_returned_digests(spark, tmp_path, docs, rows):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.ids_sha256, r.decoded_sha256) for r in jobs.byte_pair_round_trip(spark, str(tmp_path)).collect()}
    sha = lambda x: hashlib.sha256(x).hexdigest()
    assert got == {i: (sha(np.array(ids_of(t or ""), "<u4").tobytes()), sha((t or "").encode())) for i, t, *_ in rows}
