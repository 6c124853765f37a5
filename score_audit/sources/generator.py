"""Synthetic labelled, scored payments, generated in parallel and repeatable by key.

Every value is a pure function of (stream key, field, row id), so the same specs give the
same rows whatever the partitioning. Rows are produced in blocks: a spec becomes block
rows, the blocks are spread over tasks, and each task expands its blocks into payments.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from score_audit.functions.draws import uniform, uniform_int, uniform_real
from score_audit.operators.ordering import global_positions, sequence_within
from score_audit.sources.storage import materialize
from score_audit.sources.tables import COHORT_SPECS_SCHEMA

GENERATED_COLUMNS = (
    "spec_id", "txn_id", "user_id", "shop_id", "use_dt", "price", "discount", "pay_method", "label", "probability",
)

# Equal ranges of the fraud keys that are counted to find the one holding the last fraud row.
KEY_RANGES = 4096


def _row_ids(specs: DataFrame, block_rows: int) -> DataFrame:
    n = F.col("num_entries")
    blocks = specs.filter(n > 0).select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(n / F.lit(block_rows)).cast("long") - 1)).alias("_sa_block")
    )
    blocks = blocks.repartition("spec_id", "_sa_block")
    start = F.col("_sa_block") * F.lit(block_rows)
    end = F.least(start + F.lit(block_rows), n) - 1
    return blocks.select("*", F.explode(F.sequence(start, end)).alias("txn_id")).drop("_sa_block")


def _last_fraud_rows(specs: DataFrame, block_rows: int) -> DataFrame:
    """Per spec with fraud, the key and id of its last fraud row in key order.

    Keys are counted by range first; only the range that holds the last fraud row is
    ordered, a small share of all rows.
    """
    fraud_key = uniform(F.col("stream_key"), "fraud", F.col("txn_id"))
    key_range = F.floor(fraud_key * KEY_RANGES)
    n_fraud = F.least(F.floor(F.col("num_entries").cast("double") * F.col("fraud_fraction")), F.col("num_entries"))
    counts = _row_ids(specs, block_rows).groupBy("spec_id", n_fraud.alias("_sa_fraud"), key_range.alias("_sa_range")).count()
    upto = F.sum("count").over(Window.partitionBy("spec_id").orderBy("_sa_range"))
    left = F.col("_sa_fraud") - (F.col("_sa_upto") - F.col("count"))
    last = counts.withColumn("_sa_upto", upto).filter((left > 0) & (F.col("_sa_fraud") <= F.col("_sa_upto")))
    last = materialize(last.select("spec_id", "_sa_range", left.alias("_sa_left")), "fraud_ranges")
    rows = _row_ids(specs.join(last, "spec_id"), block_rows).filter(key_range == F.col("_sa_range"))
    rows = rows.select("spec_id", "_sa_left", "txn_id", fraud_key.alias("_sa_last_key"))
    ranked = sequence_within(rows, ["spec_id"], [F.col("_sa_last_key"), F.col("txn_id")], seq_col="_sa_rank", name="generate")
    found = ranked.filter(F.col("_sa_rank") == F.col("_sa_left"))
    return materialize(found.select("spec_id", "_sa_last_key", F.col("txn_id").alias("_sa_last_id")), "last_fraud_rows")


def generate_transactions(specs: DataFrame, block_rows: int = 100_000) -> DataFrame:
    """Rows for every spec: ``txn_id`` 0..num_entries-1 and the payment columns.

    Each spec row gives the inclusive user and shop id ranges, the time range, payment
    methods, the fraud fraction and a stream key. Exactly floor(num_entries x fraction)
    rows (computed in doubles) are fraud: the rows with the lowest random keys. Amounts are U(10, 500) rounded to whole units, discount
    is that first amount times U(0, 0.3) rounded, and fraud rows then get a new amount
    from U(300, 500). Scores are U(0, 0.6) for normal and U(0.4, 1) for fraud rows, with
    three decimals, so the two ranges overlap.
    """
    ids = _row_ids(specs.join(_last_fraud_rows(specs, block_rows), "spec_id", "left"), block_rows)
    key, row = F.col("stream_key"), F.col("txn_id")
    among = F.struct(uniform(key, "fraud", row), row) <= F.struct("_sa_last_key", "_sa_last_id")
    label = F.when(F.col("_sa_last_id").isNotNull() & among, 1).otherwise(0)
    span = F.timestamp_diff("MICROSECOND", F.col("date_start"), F.col("date_end"))
    offset = F.floor(uniform(key, "time", row) * (span + 1)).cast("long")
    methods = F.col("payment_methods")
    pick = (F.floor(uniform(key, "method", row) * F.size(methods)) + 1).cast("int")
    first_amount = F.bround(uniform_real(uniform(key, "amount", row), 10.0, 500.0), 0)
    discount = F.bround(first_amount * uniform_real(uniform(key, "discount", row), 0.0, 0.3), 0)
    fraud_amount = F.bround(uniform_real(uniform(key, "fraud_amount", row), 300.0, 500.0), 0)
    u_score = uniform(key, "score", row)
    score = F.when(label == 1, F.bround(uniform_real(u_score, 0.4, 1.0), 3)).otherwise(F.bround(uniform_real(u_score, 0.0, 0.6), 3))
    return ids.select(
        F.col("spec_id"),
        row.alias("txn_id"),
        uniform_int(uniform(key, "user", row), F.col("user_id_min"), F.col("user_id_max")).cast("string").alias("user_id"),
        uniform_int(uniform(key, "shop", row), F.col("shop_id_min"), F.col("shop_id_max")).cast("string").alias("shop_id"),
        F.timestamp_add("MICROSECOND", offset, F.col("date_start")).cast("timestamp_ntz").alias("use_dt"),
        F.when(label == 1, fraud_amount).otherwise(first_amount).cast("double").alias("price"),
        discount.cast("double").alias("discount"),
        F.element_at(methods, pick).alias("pay_method"),
        label.alias("label"),
        score.cast("double").alias("probability"),
    )


def generate_cohort(
    spark: SparkSession,
    num_entries: int,
    user_id_range: tuple[int, int],
    shop_id_range: tuple[int, int],
    date_range: tuple[dt.datetime, dt.datetime],
    payment_methods: Sequence[str],
    fraud_fraction: float = 0.01,
    stream_key: int = 0,
) -> DataFrame:
    """One synthetic cohort from plain arguments (ranges inclusive), without ``spec_id``."""
    spec = spark.createDataFrame(
        [(0, "cohort", num_entries, *user_id_range, *shop_id_range, *date_range, list(payment_methods), fraud_fraction, stream_key)],
        COHORT_SPECS_SCHEMA,
    )
    return generate_transactions(spec).drop("spec_id")


def shuffle_rows(df: DataFrame, seed: int, pos_col: str = "position") -> DataFrame:
    """Every row once, numbered 1..N in a random order fixed by the seed.

    The order key is a hash of the seed and the row's values, so it does not depend on
    partitioning; identical rows tie, which leaves the output unchanged.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    keyed = df.withColumn("_sa_key", key)
    atomic = [f.name for f in df.schema.fields if f.dataType.simpleString().split("<")[0] not in ("map", "array", "struct")]
    ranked = global_positions(keyed, [F.col("_sa_key"), *[F.col(c).asc_nulls_first() for c in atomic]], pos_col=pos_col, name="shuffle")
    return ranked.select(*df.columns, pos_col)
