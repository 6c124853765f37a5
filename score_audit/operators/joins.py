"""Joins whose small side is checked before it is broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from score_audit.sources.storage import materialize

# Largest key set sent to every task; beyond it the semi-join shuffles both sides.
MAX_BROADCAST_KEYS = 1_000_000


def keep_matching(rows: DataFrame, keys: DataFrame, on: Sequence[str], max_broadcast_keys: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Rows whose ``on`` values appear in ``keys``.

    The distinct keys are written once and counted. Up to ``max_broadcast_keys`` they are
    broadcast, so the rows are filtered where they are read without any shuffle; a larger
    key set is joined by a shuffle (where adaptive execution splits a hot key).
    """
    on = list(on)
    distinct = materialize(keys.select(*on).distinct(), "keys")
    if distinct.count() <= max_broadcast_keys:
        distinct = F.broadcast(distinct)
    return rows.join(distinct, on, "left_semi")
