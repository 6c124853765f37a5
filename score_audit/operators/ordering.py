"""Numbering rows in order within groups, without putting a whole group in one task.

``Window.partitionBy(g).orderBy(...)`` sends every row of a group to one task; one
account holding a third of all payments would then be sorted by a single core.

``sequence_over_time`` numbers rows ordered by time: within each hour of a group, so that
rows are shuffled once and a large group spreads over its hours, and adds how many rows the
group has in earlier hours. ``sequence_within`` takes any order. Its rows are sorted globally (range partitioning, which Spark balances by sampling,
so a hot group spreads over many partitions), their partition and position are fixed by
writing them once, and each (group, partition) chunk gets its offset from a small table
of chunk sizes. The only windows run over that chunk table, or over one chunk.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from score_audit.functions.timeline import days_since_epoch
from score_audit.sources.storage import materialize

_PART = "_sa_part"
_POS = "_sa_pos"
_HOUR = "_sa_hour"
# Rows without a time come after all others.
_NO_TIME = 1 << 62


def _positioned(df: DataFrame, sort: Sequence[Column], name: str) -> DataFrame:
    ordered = (
        df.orderBy(*sort)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    # Partition ids and positions depend on the physical layout; writing them once makes
    # every later use see the same numbers, even after a lost executor.
    return materialize(ordered, name)


def _join_chunks(rows: DataFrame, chunks: DataFrame, keys: Sequence[str], small: bool) -> DataFrame:
    renamed = chunks
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_sa_r_{k}")
    if small:
        # One row per partition of the sorted data: bounded by the partition count.
        renamed = F.broadcast(renamed)
    cond = [rows[k].eqNullSafe(renamed[f"_sa_r_{k}"]) for k in keys]
    return rows.join(renamed, cond, "inner").drop(*[f"_sa_r_{k}" for k in keys])


def sequence_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    seq_col: str = "seq",
    running: Mapping[str, Column] | None = None,
    group_totals: Mapping[str, Column] | None = None,
    next_cols: Sequence[str] = (),
    name: str = "sequence",
) -> DataFrame:
    """Number rows 1, 2, ... within each group of ``keys`` in ``order``.

    running: output name -> per-row number; adds its running total up to and including
        the row, in the same order.
    group_totals: output name -> per-row number; adds its total over the whole group to
        every row (for example, whether the user has any false negative).
    next_cols: for each column c, adds ``next_c`` from the following row of the group,
        NULL on the last row.

    With no keys the whole table is one group and ``seq_col`` is the global position.
    """
    keys = list(keys)
    running = dict(running or {})
    group_totals = dict(group_totals or {})
    sort = [*(F.col(k).asc_nulls_first() for k in keys), *order]
    ranked = _positioned(df, sort, name)

    aggs = [F.count(F.lit(1)).alias("_sa_n"), F.min(_POS).alias("_sa_first")]
    aggs += [F.sum(e).alias(f"_sa_sum_{n}") for n, e in running.items()]
    aggs += [F.sum(e).alias(f"_sa_tot_{n}") for n, e in group_totals.items()]
    # The first row of each chunk, one column at a time: min_by over a primitive column
    # aggregates by hashing, where a struct would force a sort of every row.
    aggs += [F.min_by(F.col(c), F.col(_POS)).alias(f"_sa_head_{i}") for i, c in enumerate(next_cols)]
    chunks = ranked.groupBy(*keys, _PART).agg(*aggs)

    in_order = Window.partitionBy(*keys).orderBy(_PART)
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    cols = [*keys, _PART, "_sa_first", F.coalesce(F.sum("_sa_n").over(before), F.lit(0)).alias("_sa_offset")]
    cols += [F.coalesce(F.sum(f"_sa_sum_{n}").over(before), F.lit(0)).alias(f"_sa_carry_{n}") for n in running]
    cols += [F.sum(f"_sa_tot_{n}").over(whole).alias(n) for n in group_totals]
    if next_cols:
        head = F.struct(*[F.col(f"_sa_head_{i}").alias(c) for i, c in enumerate(next_cols)])
        cols += [
            F.lead(head).over(in_order).alias("_sa_next_head"),
            (F.col("_sa_first") + F.col("_sa_n") - 1).alias("_sa_last"),
        ]
    chunks = chunks.select(*cols)

    out = _join_chunks(ranked, chunks, [*keys, _PART], small=not keys)
    out = out.withColumn(seq_col, (F.col("_sa_offset") + F.col(_POS) - F.col("_sa_first") + 1).cast("long"))
    helpers = [_PART, _POS, "_sa_first", "_sa_offset"]
    if running or next_cols:
        chunk_order = Window.partitionBy(*keys, _PART).orderBy(_POS)
        upto = chunk_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        for n, e in running.items():
            out = out.withColumn(n, F.col(f"_sa_carry_{n}") + F.sum(e).over(upto))
            helpers.append(f"_sa_carry_{n}")
        if next_cols:
            within = F.lead(F.struct(*[F.col(c) for c in next_cols])).over(chunk_order)
            out = out.withColumn("_sa_next", F.when(F.col(_POS) == F.col("_sa_last"), F.col("_sa_next_head")).otherwise(within))
            for c in next_cols:
                out = out.withColumn(f"next_{c}", F.col("_sa_next")[c])
            helpers += ["_sa_next", "_sa_next_head", "_sa_last"]
    return out.drop(*helpers)


def global_positions(df: DataFrame, order: Sequence[Column], pos_col: str = "position", **kwargs) -> DataFrame:
    """Number every row 1..N in ``order`` across the whole table (see ``sequence_within``)."""
    return sequence_within(df, [], order, seq_col=pos_col, **kwargs)


def sequence_over_time(
    df: DataFrame, group: str, time: str, order: Sequence[Column], seq_col: str = "seq", next_cols: Sequence[str] = ()
) -> DataFrame:
    """Number each group's rows 1, 2, ... in ``order``, which must begin with ``time``, missing
    times last.

    next_cols: for each column c, adds ``next_c`` from the group's following row, NULL on the
    last. Rows without a group are left out. Rows without a time share one hour.
    """
    hour = F.floor(days_since_epoch(F.col(time)) * 24)
    rows = df.withColumn(_HOUR, F.coalesce(hour, F.lit(_NO_TIME)))
    within = Window.partitionBy(group, _HOUR).orderBy(*order)
    numbered = rows.withColumn("_sa_place", F.row_number().over(within))
    if next_cols:
        numbered = numbered.withColumn("_sa_next", F.lead(F.struct(*next_cols)).over(within))

    first = F.col("_sa_place") == 1
    heads = [F.max(F.when(first, F.col(c))).alias(f"_sa_head_{i}") for i, c in enumerate(next_cols)]
    hours = (numbered if next_cols else rows).groupBy(group, _HOUR).agg(F.count(F.lit(1)).alias("_sa_n"), *heads)
    by_hour = Window.partitionBy(group).orderBy(_HOUR)
    earlier = F.sum("_sa_n").over(by_hour.rowsBetween(Window.unboundedPreceding, -1))
    offsets = [F.col(group).alias("_sa_group"), F.col(_HOUR).alias("_sa_own_hour"), F.coalesce(earlier, F.lit(0)).alias("_sa_earlier")]
    if next_cols:
        head = F.struct(*[F.col(f"_sa_head_{i}").alias(c) for i, c in enumerate(next_cols)])
        offsets.append(F.lead(head).over(by_hour).alias("_sa_next_head"))

    same = (F.col(group) == F.col("_sa_group")) & (F.col(_HOUR) == F.col("_sa_own_hour"))
    joined = numbered.join(hours.select(*offsets), same)
    following = F.coalesce("_sa_next", "_sa_next_head") if next_cols else None
    return joined.select(
        *df.columns,
        (F.col("_sa_earlier") + F.col("_sa_place")).cast("long").alias(seq_col),
        *[following[c].alias(f"next_{c}") for c in next_cols],
    )
