"""From raw documents to packed training sequences.

Each stage takes the session, the documents its predecessor kept and the folder of tables,
and returns documents again; the last returns packed token sequences. ``run`` writes each
stage's result to the session's checkpoint folder, so a lost executor or a failed stage
never costs the stages before it.

    quality_rules      documents that fail the rules go
    near_duplicates    one document of each near-duplicate group stays
    personal_data      e-mail and IP addresses, cards, phone numbers and secrets are masked
    source_mix         documents are repeated or left out to meet the sources' weights
    packing            documents are tokenized and packed into sequences of 512 to 4096 tokens
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from score_audit.llm import jobs, mixing, packing, pii, quality, simhash
from score_audit.sources.storage import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pii.mask_personal_data(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs, jobs.tokenizer_path())


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("personal_data", personal_data),
    ("source_mix", source_mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = jobs.read_documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
