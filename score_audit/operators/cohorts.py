"""Stacking cohorts exported with different column orders and time types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from score_audit.functions.text import to_payment_time


def typed_time(df: DataFrame, time_col: str = "use_dt") -> DataFrame:
    """The frame with its time column as timestamp_ntz (text is parsed, bad text is NULL)."""
    dtype = df.schema[time_col].dataType.simpleString()
    return df.withColumn(time_col, to_payment_time(F.col(time_col), dtype))


def union_cohorts(frames: Sequence[DataFrame], time_col: str = "use_dt") -> DataFrame:
    """Stack frames by column name, keeping duplicates; a column a frame lacks is NULL for
    its rows, and the time column becomes a timestamp. Columns follow the first frame,
    then new ones in order of appearance."""
    if not frames:
        raise ValueError("nothing to stack")
    typed = [typed_time(f, time_col) for f in frames]
    out = typed[0]
    for f in typed[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def unparsed_times(df: DataFrame, time_col: str = "use_dt", by: Sequence[str] = ()) -> DataFrame:
    """How many rows carry time text that does not parse (empty text included)."""
    dtype = df.schema[time_col].dataType.simpleString()
    bad = F.col(time_col).isNotNull() & to_payment_time(F.col(time_col), dtype).isNull()
    return df.groupBy(*by).agg(F.count_if(bad).cast("long").alias("n_unparsed"), F.count(F.lit(1)).cast("long").alias("n_rows"))
