"""The text operations over a folder of tables.

Each job reads ``documents.parquet`` whole and returns its result as a DataFrame. Digests
stand in for texts and files, so results stay small and can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from score_audit.llm import bpe, language_model, mixing, packing, phrases, pii, quality, resampling, simhash, substrings, suffixes, winnowing
from score_audit.sources.storage import materialize


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts, distances to the language and verdict of every document."""
    judged = quality.judge_quality(read_documents(spark, tables_dir))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "class_distance", "word_distance",
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_documents(spark, tables_dir))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of each checked kind, and all spans."""
    found = pii.find_personal_data(read_documents(spark, tables_dir))
    kinds = F.transform("base_spans", lambda s: s["kind"])
    counts = {f"n_{k}": (F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long") for k in pii.PATTERNS}
    digest = F.sha2(pii.span_text(F.col("base_spans")), 256)
    return found.select("doc_id", *[c.alias(n) for n, c in counts.items()], digest.alias("base_sha256"), pii.span_text(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    sizes = materialize(mixing.document_sizes(read_documents(spark, tables_dir)), "sizes")
    mixed = mixing.mix(sizes)
    rows = mixed.withColumn("_row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    return rows.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every tokenized document lies in the packed sequences."""
    packed = packing.pack_documents(read_documents(spark, tables_dir), tokenizer_path())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "sequence_size", "offset", "step_group")


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words found elsewhere."""
    left = substrings.remove_repeats(read_documents(spark, tables_dir))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def suffix_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes from earlier documents."""
    left = suffixes.remove_repeated_strings(read_documents(spark, tables_dir))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, and how far it stands an edit.

    The edit replaces the last half of a text by the start of the next document.
    """
    pairs = winnowing.with_next(read_documents(spark, tables_dir))
    text, other = F.coalesce("text", F.lit("")), F.coalesce("next_text", F.lit(""))
    half = F.floor(F.length(text) / 2).cast("int")
    edited = F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(other, F.lit(1), half))
    pairs = pairs.withColumn("edited", edited).withColumn("edited_prints", winnowing.fingerprint(F.col("edited")))
    return pairs.select(
        "doc_id",
        F.length(text).cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        winnowing.fingerprint_text(F.col("prints")).alias("fingerprint"),
        winnowing.fingerprint_text(F.col("edited_prints")).alias("edited_fingerprint"),
        winnowing.likeness(F.col("prints"), F.col("edited_prints")).alias("near_edited"),
        winnowing.likeness(F.col("prints"), F.col("next_prints")).alias("near_next"),
    )


def quality_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of every document for a corpus like the good ones among the labelled, and
    the sample: as large a share of all documents as is good among the labelled."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    good = labels.where("quality = 1").select("doc_id")
    return resampling.resample(read_documents(spark, tables_dir), good, resampling.target_share(labels))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model of the training documents."""
    return language_model.score_documents(read_documents(spark, tables_dir))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, and the text that these decode to."""
    path = tokenizer_path("byte_bpe_50k.json")
    decoded = bpe.decode_documents(bpe.encode_documents(read_documents(spark, tables_dir), path), path)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrases of each language that stand together most, with the uses of their parts."""
    return phrases.collocations(read_documents(spark, tables_dir))
