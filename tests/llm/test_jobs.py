"""What the jobs return, against plain computations over the same small table."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from score_audit.llm import jobs, winnowing
from score_audit.llm.text import WHITE

sha = lambda data: hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(docs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    docs.write.parquet(f"{folder}/documents.parquet")
    return folder


def returned(frame):
    return {r.doc_id: r for r in frame.collect()}


def test_fingerprints_are_those_of_sliding_windows(spark, tables, rows):
    got = returned(jobs.document_fingerprints(spark, tables))
    texts = [t or "" for _, t, *_ in rows]
    edited = []
    for k, text in enumerate(texts):
        half = len(text) // 2
        edited.append(text[: len(text) - half] + texts[k - 1][:half])
    # Spark gives the hash of every run of words; which of them stay is worked out here.
    word_lists = [[w for w in re.split(WHITE + "+", t) if w] for t in texts + edited]
    runs = {tuple(ws[i : i + winnowing.GRAM]) for ws in word_lists for i in range(max(1, len(ws) - winnowing.GRAM + 1)) if ws}
    frame = spark.createDataFrame([(list(r),) for r in runs], "r array<string>")
    whole = F.xxhash64(*[F.get("r", k) for k in range(winnowing.GRAM)])
    hashes = {tuple(r.r): r.h >> 32 for r in frame.select("r", F.when(F.size("r") == winnowing.GRAM, whole).otherwise(F.xxhash64("r")).alias("h")).collect()}

    def chosen(ws):
        hs = [(hashes[tuple(ws[i : i + winnowing.GRAM])], -i) for i in range(max(1, len(ws) - winnowing.GRAM + 1)) if ws]
        spans = [hs[i : i + winnowing.WINDOW] for i in range(max(1, len(hs) - winnowing.WINDOW + 1))]
        return {min(s) for s in spans if s}

    prints = [chosen(ws) for ws in word_lists]

    def likeness(a, b):
        a, b = {h for h, _ in a}, {h for h, _ in b}
        return len(a & b) / len(a | b) if a | b else 1.0

    shown = lambda text: {(int(h, 16), -int(p)) for h, p in (x.split(":") for x in text.split())}
    signed = lambda found: {(h & 0xFFFFFFFF, p) for h, p in found}
    for k, (i, *_) in enumerate(rows):
        r, after = got[i], prints[len(rows) + k]
        assert (r.n_chars, r.edited_sha256) == (len(texts[k]), sha(edited[k]))
        assert {(h & 0xFFFFFFFF, p) for h, p in shown(r.fingerprint)} == signed(prints[k])
        assert math.isclose(r.near_edited, likeness(prints[k], after)) and math.isclose(r.near_next, likeness(prints[k], prints[k - 1]))


def test_mix_targets_share_all_words(spark, tables, rows):
    got = returned(jobs.source_mix(spark, tables))
    sizes, by_source = {i: len((t or "").encode().split()) for i, t, *_ in rows}, defaultdict(int)
    for i, _, _, source, _ in rows:
        by_source[source] += sizes[i]
    sources = sorted(by_source, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(sources)}
    full: dict = {}
    while True:
        left, open_ = sum(sizes.values()) - sum(full.values()), [s for s in sources if s not in full]
        target = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = {s: 3 * by_source[s] for s in open_ if target[s] > 3 * by_source[s]}
        if not over:
            break
        full |= over
    target |= full
    for i, _, _, source, _ in rows:
        r = got[i]
        assert (r.size, r.source_size) == (sizes[i], by_source[source]) and math.isclose(r.target, target[source])
        assert r.taken <= 3 * r.size
    for source in sources:
        own = [got[i] for i, _, _, s, _ in rows if s == source]
        assert abs(sum(r.taken for r in own) - target[source]) <= max(r.size for r in own)


def test_personal_data_counts_and_digest(spark, tmp_path):
    # Made-up addresses and numbers.
    texts = ["Mail a.b@c-d.org or x@y.zz", "1.2.3.4 and 1.2.3.400", "4111 1111 1111 1111, 4111 1111 1111 1112", "+1 (555) 123-4567 +12", "", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = returned(jobs.personal_data(spark, str(tmp_path)))
    spans = ["email:5:16,email:20:26", "ip:0:7", "card:0:19", "phone:0:17", "", ""]
    for i, expected in enumerate(spans):
        kinds = Counter(s.split(":")[0] for s in expected.split(",") if s)
        r = got[i]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [kinds[k] for k in ("email", "ip", "card", "phone")]
        assert (r.spans, r.base_sha256) == (expected, sha(expected))


def test_packed_sequences_have_little_padding(spark, tables, rows):
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path())
    texts = {i: t or "" for i, t, *_ in rows}
    used: Counter = Counter()
    for r in jobs.packed_sequences(spark, tables).collect():
        ids = np.array(tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids + [2], "<u4")
        assert r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
        used[r.sequence_id] += r.length
    # Sequences as long as a power of two need no padding; all others are padded to the context.
    assert sum(4096 - n for n in used.values() if n & (n - 1)) < 4096 and max(used.values()) <= 4096


def test_digests_of_what_is_left(spark, tables, rows):
    words = {i: (t or "").encode().split() for i, t, *_ in rows}
    windows = Counter(tuple(w[j : j + 35]) for w in words.values() for j in range(len(w) - 34))
    for i, r in returned(jobs.substring_dedup(spark, tables)).items():
        w = words[i]
        gone = {k for j in range(len(w) - 34) if windows[tuple(w[j : j + 35])] > 1 for k in range(j, j + 35)}
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(w), len(gone), sha(b" ".join(x for k, x in enumerate(w) if k not in gone)))


def test_resampling_weights_and_sample(spark, tables, rows):
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(40)], "doc_id bigint, quality int").write.parquet(f"{tables}/labels.parquet")
    got = returned(jobs.quality_resampling(spark, tables))
    ranked = sorted(got.values(), key=lambda r: -r.key)
    kept = math.ceil(len(rows) / 4)
    assert {r.doc_id for r in ranked[:kept]} == {r.doc_id for r in got.values() if r.kept}
    # One word and one pair of words per word but the last.
    assert all(got[i].n_features == max(0, 2 * len((t or "").encode().split()) - 1) for i, t, *_ in rows)
