"""The synthetic generator and the repeatable shuffle."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from score_audit.sources.generator import generate_cohort, generate_transactions, shuffle_rows
from score_audit.sources.tables import COHORT_SPECS_SCHEMA, read_payments
from tests.compare import normalized

# Cohorts for the cases to test: no fraud, all fraud, a fraction that truncates, one user and shop.
SPECS = [
    (1, "honest", 640, 200, 231, 3, 6, dt.datetime(2022, 3, 1), dt.datetime(2022, 4, 1), ["voucher", "transfer"], 0.0, 11),
    (2, "theft", 75, 220, 240, 3, 6, dt.datetime(2022, 4, 3), dt.datetime(2022, 4, 5), ["voucher"], 1.0, 12),
    (3, "mixed", 100, 50, 60, 1, 3, dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 2), ["card"], 0.29, 13),
    (4, "single", 7, 5, 5, 9, 9, dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 1, 0, 0, 1), ["cash"], 0.5, 14),
]


def _specs(spark, partitions=1):
    return spark.createDataFrame(SPECS, COHORT_SPECS_SCHEMA).repartition(partitions)


def test_counts_ranges_and_exact_fraud(spark):
    rows = generate_transactions(_specs(spark), block_rows=37).collect()
    by_spec = {}
    for r in rows:
        by_spec.setdefault(r.spec_id, []).append(r)
    for spec in SPECS:
        sid, _, n, umin, umax, smin, smax, start, end, methods, frac, _ = spec
        got = by_spec[sid]
        assert sorted(r.txn_id for r in got) == list(range(n))
        assert sum(r.label for r in got) == math.floor(n * frac)
        for r in got:
            assert umin <= int(r.user_id) <= umax and smin <= int(r.shop_id) <= smax
            assert start <= r.use_dt <= end
            assert r.pay_method in methods
            assert None not in tuple(r)
            if r.label == 1:
                assert 300 <= r.price <= 500 and 0.4 <= r.probability <= 1.0
            else:
                assert 10 <= r.price <= 500 and 0.0 <= r.probability <= 0.6
            assert r.price == round(r.price) and round(r.probability, 3) == r.probability
            assert 0 <= r.discount <= 150


def test_same_rows_whatever_the_partitioning(spark):
    a = sorted(tuple(r) for r in generate_transactions(_specs(spark, 1), block_rows=1000).collect())
    b = sorted(tuple(r) for r in generate_transactions(_specs(spark, 3), block_rows=13).collect())
    assert a == b


def test_fraud_rows_are_spread(spark):
    rows = generate_transactions(_specs(spark), block_rows=50).filter("spec_id = 3").collect()
    fraud_ids = sorted(r.txn_id for r in rows if r.label == 1)
    assert fraud_ids != list(range(len(fraud_ids)))
    assert min(fraud_ids) < 50 < max(fraud_ids)


def _position(row):
    return row.position


def test_shuffle_is_a_repeatable_permutation(spark, data_root):
    payments = read_payments(spark, f"{data_root}/odd")
    first = shuffle_rows(payments.repartition(3), 7)
    again = shuffle_rows(payments.repartition(7), 7)
    other = shuffle_rows(payments, 8)
    n = payments.count()
    positions = [r.position for r in first.select("position").collect()]
    assert sorted(positions) == list(range(1, n + 1))
    cols = first.columns
    assert normalized(sorted(first.collect(), key=_position), cols) == normalized(sorted(again.collect(), key=_position), cols)
    assert normalized([tuple(r)[:-1] for r in first.collect()], payments.columns) == normalized(payments.collect(), payments.columns)
    assert [r.txn_id for r in sorted(first.collect(), key=_position)[:50]] != [r.txn_id for r in sorted(other.collect(), key=_position)[:50]]
    fraud_in_first_tenth = first.filter((F.col("position") <= n // 10) & (F.col("label") == 1)).count()
    assert fraud_in_first_tenth < payments.filter("label = 1").count() * 0.3


def test_generator_schema(spark):
    df = generate_transactions(_specs(spark))
    assert [f.name for f in df.schema.fields] == [
        "spec_id", "txn_id", "user_id", "shop_id", "use_dt", "price", "discount", "pay_method", "label", "probability"
    ]
    assert df.schema["use_dt"].dataType == T.TimestampNTZType()


def test_one_cohort_from_plain_arguments(spark):
    fraud = generate_cohort(
        spark, 60, (7, 19), (2, 4), (dt.datetime(2022, 5, 1), dt.datetime(2022, 5, 3)), ["voucher"], 1.0, 5
    ).collect()
    assert len(fraud) == 60 and all(r.label == 1 and 0.4 <= r.probability <= 1.0 for r in fraud)
    assert "spec_id" not in fraud[0].asDict()
