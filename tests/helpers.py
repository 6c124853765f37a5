"""Small tables built by tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from score_audit.roles import Roles

GOLDEN_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("use_dt", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("probability", T.DoubleType()),
    ]
)

# Eight hand-worked payments (made up for the tests): outcomes at 0.5 are TN TP FN FP TP TN FP TN.
GOLDEN_ROWS = [
    (1, "10", dt.datetime(2024, 1, 1, 9), 100.0, 0, 0.1),
    (2, "10", dt.datetime(2024, 1, 2, 9), 400.0, 1, 0.9),
    (3, "10", dt.datetime(2024, 1, 3, 9), 350.0, 1, 0.4),
    (4, "2", dt.datetime(2024, 1, 1, 10), 50.0, 0, 0.5),
    (5, "2", dt.datetime(2024, 1, 2, 10), 450.0, 1, 0.5),
    (6, "2", dt.datetime(2024, 1, 2, 10), 20.0, 0, 0.2),
    (7, "3", dt.datetime(2024, 1, 5, 12), 80.0, 0, 0.7),
    (8, "4", dt.datetime(2024, 1, 6, 12), 30.0, 0, 0.1),
]

GOLDEN_ROLES = Roles(order_keys=("txn_id",))


def golden(spark, rows=None):
    return spark.createDataFrame(GOLDEN_ROWS if rows is None else rows, GOLDEN_SCHEMA)
