"""Column expressions over whole texts, built from Spark functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of anything but the space and the five ASCII line and tab characters.
WHITE = r"[\x20\x09-\x0D]"


def whole_rows(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """All of each row as one column ``document``, and the columns to work on.

    Whatever columns the rows have, none can clash with those that are added.
    """
    return docs.select(F.struct("*").alias("document"), *columns)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once.

    The optimizer may copy an expression to where it is used; inside a lambda that would
    repeat it for every array element. A lambda variable cannot be copied.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE + "+"), "")


def word_count(text: Column) -> Column:
    """How many words a text has; 0 for NULL."""
    return F.size(words(text)).cast("long")


def ngram_hashes(tokens: Column, n: int) -> Column:
    """64-bit hashes of every run of ``n`` tokens; none for shorter texts."""

    def hashed(ts: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(ts) - n)
        grams = F.transform(starts, lambda i: F.xxhash64(*[F.get(ts, i + k) for k in range(n)]))
        return F.when(F.size(ts) >= n, grams).otherwise(F.array().cast("array<bigint>"))

    return let(tokens, hashed)


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, b: a + b)


def running_totals(numbers: Column, block: int = 256) -> Column:
    """Sums of an array of longs up to and including each element.

    A fold that appends copies its array at every step; folding blocks, then adding each
    block's start, keeps long arrays cheap.
    """

    def fold(part: Column) -> Column:
        start = F.array().cast("array<bigint>")
        return F.aggregate(part, start, lambda sums, x: F.concat(sums, F.array(x + F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0)))))

    def joined(blocks: Column) -> Column:
        ends = fold(F.transform(blocks, lambda b: F.element_at(b, -1)))
        shifted = lambda ends: F.flatten(F.transform(blocks, lambda b, i: let(F.when(i > 0, F.get(ends, i - 1)).otherwise(0), lambda s: F.transform(b, lambda x: x + s))))
        return let(ends, shifted)

    def split(xs: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor((F.size(xs) - 1) / block).cast("int"))
        blocks = F.transform(starts, lambda b: fold(F.slice(xs, b * block + 1, block)))
        return F.when(F.size(xs) <= block, fold(xs)).otherwise(let(blocks, joined))

    return let(numbers, split)


def find_all(text: Column, pattern: str, context: int = 0) -> Column:
    """Leftmost, non-overlapping matches of a pattern that never matches nothing.

    Each has ``start`` and ``end`` in code points (end exclusive), ``value`` and, with a
    ``context``, the text of that length ``before`` it. Splitting at the matches gives the
    texts between them, whose lengths give the positions.
    """
    none = F.array().cast("array<struct<start:bigint,end:bigint,value:string,before:string>>")

    def place(pieces: Column) -> Column:
        def spans(found: Column) -> Column:
            steps = F.zip_with(F.slice(pieces, 1, F.size(found)), found, lambda p, v: F.length(p).cast("long") + F.length(v))
            return let(
                running_totals(steps),
                lambda ends: F.zip_with(
                    F.zip_with(ends, found, lambda e, v: F.struct((e - F.length(v)).alias("start"), e.alias("end"), v.alias("value"))),
                    F.slice(pieces, 1, F.size(found)),
                    lambda s, p: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), F.right(p, F.lit(context)).alias("before")),
                ),
            )

        return F.when(F.size(pieces) > 1, let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), spans)).otherwise(none)

    return let(F.split(text, pattern, -1), place)
