"""Column roles of a scored table and the checks made before any analysis."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from score_audit.sources.tables import SchemaError

_INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_TIME_TYPES = (T.TimestampType, T.TimestampNTZType, T.DateType)


@dataclass(frozen=True)
class Roles:
    """Which column plays which part, and the decision threshold.

    entity: whose history is reviewed (a user); amount: the payment amount; time: when
    it happened; score: model score in [0, 1]; label: true label, 1 for fraud.
    ``order_keys`` break ties between rows with the same time, so every ordering is
    repeatable.
    """

    entity: str = "user_id"
    amount: str = "price"
    time: str = "use_dt"
    score: str = "probability"
    label: str = "label"
    threshold: float = 0.5
    order_keys: tuple[str, ...] = ("txn_id", "ingest_ts")

    def with_threshold(self, threshold: float) -> Roles:
        check_threshold(threshold)
        return replace(self, threshold=threshold)

    def history_order(self, columns: Sequence[str] = ()) -> list:
        """Row order inside an entity's history: time with missing times last, then the
        order keys, then any further ``columns`` so that rows tying on all of those (a
        redelivery that differs in some value) still get a repeatable place."""
        used = {self.entity, self.time, *self.order_keys}
        extra = [F.col(c).asc_nulls_last() for c in columns if c not in used]
        return [F.col(self.time).asc_nulls_last(), *[F.col(k).asc_nulls_last() for k in self.order_keys], *extra]


DEFAULT_ROLES = Roles()


def orderable_columns(df: DataFrame) -> list[str]:
    """Columns of atomic types, usable as sort keys."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.AtomicType)]

_ROLE_KINDS = {
    "label": "integer or boolean",
    "score": "numeric",
    "amount": "numeric",
    "time": "timestamp or date",
    "entity": "atomic",
}


def check_threshold(threshold) -> None:
    """A threshold must be a real number in [0, 1]."""
    if isinstance(threshold, bool) or not isinstance(threshold, (int, float)):
        raise SchemaError(f"threshold must be a number, got {threshold!r}")
    if math.isnan(threshold) or not 0.0 <= float(threshold) <= 1.0:
        raise SchemaError(f"threshold must lie in [0, 1], got {threshold!r}")


def _kind_ok(role: str, data_type: T.DataType) -> bool:
    if role == "label":
        return isinstance(data_type, (*_INTEGER_TYPES, T.BooleanType))
    if role in ("score", "amount"):
        return isinstance(data_type, T.NumericType)
    if role == "time":
        return isinstance(data_type, _TIME_TYPES)
    return isinstance(data_type, T.AtomicType)


def check_roles(df: DataFrame, roles: Roles, needed=("entity", "amount", "time", "score", "label")) -> None:
    """Fail when a needed role column is absent (exact name) or of the wrong kind."""
    types = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for role in needed:
        name = getattr(roles, role)
        if name not in types:
            problems.append(f"{role} column {name!r} is missing")
        elif not _kind_ok(role, types[name]):
            problems.append(f"{role} column {name!r} must be {_ROLE_KINDS[role]}, not {types[name].simpleString()}")
    if problems:
        raise SchemaError("; ".join(problems))
    check_threshold(roles.threshold)


def bind_scored_table(
    df: DataFrame,
    user_id_col: str = "user_id",
    price_col: str = "price",
    datetime_col: str = "use_dt",
    prob_col: str = "probability",
    label_col: str = "label",
    threshold: float = 0.5,
    order_keys: tuple[str, ...] = ("txn_id", "ingest_ts"),
) -> tuple[DataFrame, Roles]:
    """Check a caller's table against its column roles and return it ready for analysis.

    Every row and column is kept as it is, except that a boolean label becomes 1 and 0.
    """
    roles = Roles(user_id_col, price_col, datetime_col, prob_col, label_col, threshold, tuple(order_keys))
    check_roles(df, roles)
    if isinstance(df.schema[label_col].dataType, T.BooleanType):
        df = df.withColumn(label_col, F.col(label_col).cast("int"))
    return df, roles
