"""Each text operation against a plain computation over the same small documents."""

from __future__ import annotations

import math
import os
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from score_audit.llm import jobs, language_model, mixing, packing, pii, quality, resampling, simhash, substrings, suffixes, winnowing
from score_audit.llm.trie import PROBABILITIES, EliasFano


def split(text):
    return (text or "").encode().split()


def test_repeated_strings_of_earlier_documents_go(docs, rows):
    got = {r.doc_id: r for r in suffixes.remove_repeated_strings(docs).collect()}
    seen = set()
    for i, text, *_ in rows:
        data = (text or "").encode()
        starts = [data[j : j + 50] for j in range(len(data) - 49)]
        gone = {k for j, s in enumerate(starts) if s in seen for k in range(j, j + 50)}
        seen.update(starts)
        assert bytes(got[i].kept) == bytes(c for k, c in enumerate(data) if k not in gone)
        assert (got[i].n_removed, got[i].n_spans) == (len(gone), sum(k - 1 not in gone for k in gone))


def test_repeated_windows_go_everywhere(docs, rows):
    got = {r.doc_id: r for r in substrings.remove_repeats(docs).collect()}
    windows = Counter(tuple(w[j : j + 35]) for _, t, *_ in rows for w in [split(t)] for j in range(len(w) - 34))
    for i, text, *_ in rows:
        words = split(text)
        gone = {k for j in range(len(words) - 34) if windows[tuple(words[j : j + 35])] > 1 for k in range(j, j + 35)}
        assert bytes(got[i].kept) == b" ".join(w for k, w in enumerate(words) if k not in gone)


def test_simhash_groups_are_those_of_all_pairs(docs, rows):
    prints = {}
    for i, text, *_ in rows:
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    got = {r.doc_id: (r.bits % (1 << 64), r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {i: (prints[i], group[i]) for i in prints}
    assert simhash.drop_near_duplicates(docs.unionByName(docs)).count() == len(set(group.values()))


@pytest.mark.parametrize("budget", [0, 2, 5])
def test_trie_join_finds_every_near_pair(budget):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 20, np.uint64)
    codes = np.unique(np.concatenate([centres ^ (np.uint64(1) << np.uint64(k)) for k in range(12)]))
    found = {(min(i, j), max(i, j)) for a, b in simhash.trie_pairs(codes, 0 or 1, budget) for i, j in zip(a.tolist(), b.tolist(), strict=True)}
    near = {(i, j) for j in range(len(codes)) for i in range(j) if codes[i] >> np.uint64(63) == codes[j] >> np.uint64(63) and int(codes[i] ^ codes[j]).bit_count() <= budget}
    assert found == near


def test_personal_data(spark):
    # Made-up addresses, numbers and a made-up token.
    text = "😀 a@b.com%x@y.org 1.2.3.4.5.6.7.8 256.1.1.1 +1 (555) 123-4567, card 4111 1111 1111 1111, token = \"0123456789abcdef0123456789abcdef01234567\""
    df = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "1 " * 3000)], "doc_id bigint, text string")
    spans = {r.doc_id: [(s.kind, text[s.start : s.end]) for s in r.spans] for r in pii.find_personal_data(df).collect()}
    kinds = ["email", "email", "ip", "ip", "card", "phone", "secret"]
    assert [k for k, _ in spans[1]] == kinds and spans[2] == spans[3] == spans[4] == []
    masked = pii.mask_personal_data(df).where("doc_id = 1").first().text
    assert not re.search(r"@|4111|0123", masked) and masked.startswith("😀 <email><email> <ip>.<ip> 256.1.1.1 <phone>")


def test_assigned_secrets_of_any_form_are_masked(spark):
    # Made-up passwords, keys and numbers.
    secrets = ["hunter2!", "correcthorsebattery", "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY", "123-45-6789", "two words, one", "p:w@host.example"]
    text = 'password = "{}"\npassword: {}\naws_secret_key={}\nssn: {}\n{{"apiKey": "{}"}} token: {}\nTurkey: cold'
    df = spark.createDataFrame([(1, text.format(*secrets))], "doc_id bigint, text string")
    assert pii.mask_personal_data(df).first().text.replace("<email>", "") == text.format(*["<secret>"] * 6)


@pytest.mark.parametrize("others", [0, 50, 3000])
def test_a_rare_kind_of_secret_is_found_among_many_of_another(others):
    found = pii.train_span_classifier({"111121": 1000, "000102": others, "011100": 1, "011000": others})
    assert {"111121", "011100"} <= found and (not others or not {"000102", "011000"} & found)


def test_ordinary_words_are_no_secrets(spark):
    # Made-up sentences and a made-up key.
    text = "Password: required field. key: value, Session: Monday, token = 12, Secret: don't, session: 10:30 api_key = \"{}\""
    df = spark.createDataFrame([(1, text.format("sk-a8f3kd02mfls93kd"))], "doc_id bigint, text string")
    assert pii.mask_personal_data(df).first().text == text.format("<secret>")


def test_short_word_lists_are_not_kept(spark):
    # Invented prose of one language, and a list of its rarer words.
    rng = np.random.default_rng(2)
    common, rare = ["the", "of", "and", "to", "in"], ["".join(rng.choice(list("abdeghilmnorst"), 6)) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(common) if rng.random() < 0.4 else rng.choice(rare) for _ in range(n))
    texts = [prose(300) for _ in range(40)] + [prose(70), " ".join(rare[:70])]
    df = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id bigint, text string, lang string")
    kept = {r.doc_id: r.kept for r in quality.judge_quality(df).collect()}
    assert kept[40] and not kept[41]


def test_last_stretch_of_a_full_batch_is_indexed(monkeypatch):
    monkeypatch.setattr(suffixes, "BATCH_SUFFIXES", 4)
    # Four strings of three bytes in all; the second stretch repeats one of the first.
    masks = suffixes.settle(pa.chunked_array([pa.array([b"abcd", b"xbcd"], pa.binary())]), np.array([1, 2]), 3)
    assert masks.tolist() == [0, 2]


def test_quality_counts(docs, rows):
    got = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        grams = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(grams)
        repeated = len({j for k, g in enumerate(grams) if often[g] > 1 for j in range(k, k + 5)})
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (len(words), sum(map(len, words)), repeated, len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 10 or 100 * repeated > 20 * len(words)) and not (r.base_failed and r.kept)


def test_mix_meets_targets(docs, rows):
    sizes = mixing.document_sizes(docs)
    mixed = mixing.mix(sizes).collect()
    ordered = lambda found: sorted(map(tuple, found), key=repr)
    assert ordered(mixed) == ordered(mixing.mix(sizes.repartition(3)).collect())
    assert math.isclose(sum({r.source: r.target for r in mixed}.values()), sum(len(split(t)) for _, t, *_ in rows))
    for source in {r.source for r in mixed}:
        own = [r for r in mixed if r.source == source]
        assert abs(sum(r.size * r.repeats for r in own) - own[0].target) <= max(r.size for r in own)
        assert all(0 <= r.repeats <= 3 for r in own)


def test_packing_round_trip(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path).orderBy("doc_id", "start").collect()
    for i, text, *_ in rows:
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in pieces if p.doc_id == i])
        assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    used, sizes, steps = {}, {p.sequence_id: p.sequence_size for p in pieces}, {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == used.get(p.sequence_id, 0)
        used[p.sequence_id] = p.offset + p.length
        steps.setdefault(p.step_group, {})[p.sequence_id] = p.sequence_size
    # Only one window of a packing group is padded.
    assert sum(used[w] < sizes[w] for w in used) <= 1 and all(used[w] <= sizes[w] for w in used)
    assert len(set(sizes.values())) > 1 and set(sizes.values()) <= {512, 1024, 2048, 4096}
    assert all(len(set(s.values())) == 1 and sum(s.values()) <= 64 * 4096 for s in steps.values())


def test_windows_have_the_size_of_their_tier():
    parts, sizes = packing.fill_windows(np.array([4096, 3000, 1500, 900, 700, 300, 200]))
    assert sizes.tolist() == [4096, 4096, 2048, 4096]
    # Shorter pieces fill the gaps of longer windows; what none fits is filled by cutting one.
    assert parts.tolist() == [
        [0, 0, 4096, 0, 0],
        [1, 0, 3000, 1, 0], [3, 0, 900, 1, 3000], [2, 0, 196, 1, 3900],
        [2, 196, 1304, 2, 0], [4, 0, 700, 2, 1304], [5, 0, 44, 2, 2004],
        [5, 44, 256, 3, 0], [6, 0, 200, 3, 256],
    ]


def test_language_model_counts(docs, rows):
    words = {i: [w.lower() for w in split(t)] + [None] for i, t, *_ in rows}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in words}
    counts = Counter(w for i in words if not held[i] for w in words[i])
    total = sum(counts.values())
    got = language_model.score_documents(docs).collect()
    for r in got:
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words[r.doc_id])
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.held_out == held[r.doc_id] and r.train_tokens == total
        assert (r.n_tokens, r.n_known) == (len(words[r.doc_id]), sum(counts[w] > 0 for w in words[r.doc_id]))


def test_language_model_gains_on_held_out_text(spark):
    # Invented text with an order of words: each is followed by one of four others.
    rng = np.random.default_rng(5)
    walk = lambda: " ".join(f"w{x % 97}" for x in np.cumsum(rng.integers(1, 5, 150)))
    df = spark.createDataFrame([(i, walk()) for i in range(60)], "doc_id bigint, text string")
    scores = [r for r in language_model.score_documents(df).collect() if r.held_out]
    assert scores and all(r.score > 0.7 * r.base_score for r in scores)


def test_rare_successors_of_frequent_words_keep_their_probability():
    # Counts of a context used 200 million times: two common successors and 1,000 seen once.
    words, successors = np.array([9], "<u8"), np.arange(1002, dtype="<u4")
    counts = np.r_[120_000_000, 79_999_000, np.ones(1000, np.int64)].astype("<u4")
    columns = {"words": words, "counts": counts[:1], "fan": np.array([1002], "<u4"), "successors": successors, "pair_counts": counts}
    table = pa.table({"part": [0], "batch": [0], **{n: pa.array([c.tobytes()], pa.binary()) for n, c in columns.items()}})
    reply = language_model.answer(table)
    p = PROBABILITIES[np.frombuffer(reply["codes"][0].as_py(), "<u2")]
    assert np.allclose(p, (counts - language_model.DISCOUNT) / 200_000_000, rtol=0.005)
    assert p.sum() + np.frombuffer(reply["left"][0].as_py(), "<f4")[0] <= 1 + 1e-6


def test_counting_pairs_takes_little_more_memory_than_they_do():
    # Invented counts: each of 2,000 words is followed by 500 others.
    rng, n = np.random.default_rng(3), 2000
    columns = {"words": np.arange(n, dtype="<u8"), "counts": np.full(n, 500, "<u4"), "fan": np.full(n, 500, "<u4"), "successors": rng.integers(0, 1 << 32, n * 500, "<u4"), "pair_counts": np.ones(n * 500, "<u4")}
    table = pa.table({"part": [0], "batch": [0], **{k: pa.array([c.tobytes()], pa.binary()) for k, c in columns.items()}})
    tracemalloc.start()
    language_model.answer(table)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10 * table.nbytes


def test_elias_fano_returns_every_value():
    values = np.sort(np.random.default_rng(1).integers(0, 100_000, 999))
    low_bits, low, high = EliasFano.encode(values)
    assert EliasFano(len(values), low_bits, low, high).get(np.arange(len(values))).tolist() == values.tolist()


def test_fingerprints(docs, rows):
    got = {r.doc_id: r for r in winnowing.with_next(docs).withColumn("same", winnowing.likeness(F.col("prints"), F.col("next_prints"))).collect()}
    for k, (i, text, *_) in enumerate(rows):
        assert got[i].text == text and got[i].next_text == rows[k - 1][1]
        n = len(split(text)) - winnowing.GRAM + 1
        places = [winnowing.LOW - (x & winnowing.LOW) for x in got[i].prints]
        # Every window of runs has a selected one.
        assert all(any(j <= p < j + winnowing.WINDOW for p in places) for j in range(n - winnowing.WINDOW + 1))
    assert got[47].same == 1.0


def test_resampling_prefers_the_target(docs):
    target = docs.where("doc_id < 30").select("doc_id")
    got = resampling.resample(docs, target, 0.5).collect()
    assert sum(r.kept for r in got) == -(-len(got) // 2)
    mean = lambda rs: sum(r.log_weight for r in rs) / len(rs)
    assert mean([r for r in got if r.doc_id < 30]) > mean([r for r in got if r.doc_id >= 30])


def test_empty_tables(empty):
    ids = empty.select("doc_id")
    path = jobs.tokenizer_path()
    frames = [
        suffixes.remove_repeated_strings(empty), substrings.remove_repeats(empty), simhash.drop_near_duplicates(empty),
        pii.mask_personal_data(empty), quality.judge_quality(empty), mixing.mix_documents(empty), packing.pack_documents(empty, path),
        language_model.score_documents(empty), winnowing.with_next(empty), resampling.resample(empty, ids, 0.5),
    ]
    assert [f.count() for f in frames] == [0] * len(frames)


def test_missing_and_repeated_ids_do_not_stop_anything(docs):
    odd = docs.withColumn("doc_id", F.when(F.col("doc_id") % 5 > 0, F.col("doc_id") % 20)).withColumn("batch", F.lit("clash"))
    n = odd.count()
    for f in (suffixes.remove_repeated_strings, substrings.remove_repeats, pii.mask_personal_data, quality.judge_quality, language_model.score_documents, winnowing.with_next):
        assert f(odd).count() == n, f
    assert 0 < simhash.drop_near_duplicates(odd).count() < n and mixing.mix_documents(odd).count() > 0
    assert packing.pack_documents(odd, jobs.tokenizer_path()).where("start = 0").count() == n


def test_stages_return_clashing_columns_unchanged(docs):
    names = "kept n_words common common_reference class_reference _words document spans base_spans bits text_hash key_id again size taken_size _id _lang".split()
    odd = docs.withColumns({name: F.concat(F.lit(f"{name} "), F.coalesce("doc_id", F.lit(0))) for name in names})
    for stage in (quality.keep_good, simhash.drop_near_duplicates, pii.mask_personal_data, mixing.mix_documents):
        got = stage(odd)
        assert got.columns == odd.columns and got.count() > 0, stage
        assert all(r[name] == f"{name} {r.doc_id}" for r in got.collect() for name in names), stage


def test_different_texts_with_one_id_stay(spark):
    # Invented texts; the second document of id 5 is a copy of the one of id 3.
    texts = [(5, "one two three four five six"), (5, "seven eight nine ten"), (3, "seven eight nine ten"), (None, "eleven twelve"), (None, "eleven twelve")]
    df = spark.createDataFrame(texts, "doc_id bigint, text string")
    assert sorted(simhash.drop_near_duplicates(df).collect(), key=repr) == sorted([texts[0], texts[2], texts[3]], key=repr)
