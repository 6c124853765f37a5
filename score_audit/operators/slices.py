"""Groups of payments in which the model errs unusually often."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from score_audit.operators.outcomes import KIND
from score_audit.sources.storage import materialize

# A slice must hold this many rows, and at least one in a hundred of its kind.
MIN_ROWS = 20
MAX_VALUES = 100


def error_slices(classified: DataFrame, attributes: Mapping[str, Column]) -> DataFrame:
    """Slices with more errors than chance explains, and more than without any condition.

    A slice fixes one or more of the ``attributes``. Misses are counted among frauds (FN) and
    false alarms among normal payments (FP).

    A slice can only be large enough if each of its values is. One scan finds those values, at
    most 100 for each attribute and kind; a second counts rows by them, all others combined. So
    the combinations to look at stay few however many shops there are. NULL fits no value.
    """
    names = list(attributes)
    kind = F.when(F.col(KIND).isin("TP", "FN"), "FN").otherwise("FP").alias("kind")
    error = F.col(KIND).isin("FP", "FN").alias("_sa_error")
    rows = classified.filter(F.col(KIND).isNotNull()).select(kind, error, *[c.alias(n) for n, c in attributes.items()])
    size = F.count(F.lit(1)).alias("n")
    # One scan counts each attribute's values, and all rows of each kind.
    counts = rows.groupingSets([["kind"], *[["kind", n] for n in names]], "kind", *names)
    counts = materialize(counts.agg(size, F.count_if("_sa_error").alias("errors"), F.grouping_id().alias("_sa_set")), "value_counts")
    whole = counts.filter(F.col("_sa_set") == (1 << len(names)) - 1)
    totals = F.broadcast(whole.select("kind", F.col("n").alias("_sa_rows"), (F.col("errors") / F.col("n")).alias("_sa_rate")))
    large = lambda found: found.join(totals, "kind").filter((F.col("n") >= MIN_ROWS) & (F.col("n") * MAX_VALUES >= F.col("_sa_rows")))

    singles = materialize(large(counts).select("kind", *names), "large_values")
    for name in names:
        values = singles.filter(F.col(name).isNotNull()).select("kind", name, F.lit(True).alias("_sa_large"))
        rows = rows.join(F.broadcast(values), ["kind", name], "left").withColumn(name, F.when(F.col("_sa_large"), F.col(name))).drop("_sa_large")
    combined = rows.groupBy("kind", *names).agg(size.alias("_sa_n"), F.count_if("_sa_error").alias("_sa_errors"))

    sets = [["kind", *some] for k in range(len(names) + 1) for some in combinations(names, k)]
    valued = [F.max((F.grouping(n) == 1) | F.col(n).isNotNull()).alias(f"_sa_valued_{n}") for n in names]
    counted = combined.groupingSets(sets, "kind", *names).agg(F.sum("_sa_n").alias("n"), F.sum("_sa_errors").alias("errors"), *valued)
    counted = counted.filter(reduce(and_, [F.col(f"_sa_valued_{n}") for n in names]))
    # At most 100 slices per kind and set of attributes are left. Written, as they are read twice.
    slices = materialize(large(counted).select("kind", F.struct(*names).alias("_sa_slice"), "n", "errors", "_sa_rate", (F.col("errors") / F.col("n")).alias("error_rate")), "slices")

    value = lambda n: F.col(f"_sa_slice.{n}")
    without = lambda free: F.struct(*[F.when(F.lit(n != free), value(n)).alias(n) for n in names])
    wider = F.explode(F.array_compact(F.array(*[F.when(value(n).isNotNull(), without(n)) for n in names])))
    above = slices.select("kind", F.col("_sa_slice").alias("_sa_wider"), F.col("error_rate").alias("_sa_wider_rate"))
    beyond = F.col("errors") - F.col("n") * F.col("_sa_rate") > 2 * F.sqrt(F.col("n") * F.col("_sa_rate") * (1 - F.col("_sa_rate")))
    pairs = slices.filter(beyond).withColumn("_sa_wider", wider).alias("s").join(
        above.alias("w"), (F.col("s.kind") == F.col("w.kind")) & F.col("s._sa_wider").eqNullSafe(F.col("w._sa_wider"))
    )
    found = pairs.groupBy("s.kind", "_sa_slice", "n", "errors", "error_rate").agg(F.max("_sa_wider_rate").alias("_sa_most"))
    return found.filter(F.col("error_rate") > F.col("_sa_most")).select("kind", "_sa_slice.*", "n", "errors", "error_rate")
