"""Quality rules: simple counts first, then how far a text strays from its language.

Every document gets a histogram of character classes and one of its language's most
common words. Both are compared with the language's own histograms, pooled over all
documents, by the Jensen-Shannon distance (0 equal, 1 nothing in common). Short texts have
noisy histograms, so each comparison needs a minimum length and counts as passed below it.

Defined cases: a NULL or blank text has no words and fails the base rule; a NULL language
is a language of its own; a language with little text has no reference and its documents
are judged by the base rule alone; repeated rows are judged alike. All input columns are
kept; the added ones replace columns of the same name (``keep_good`` replaces none).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from score_audit.llm.text import let, ngram_hashes, whole_rows, words
from score_audit.sources.storage import materialize

REPEAT_WINDOW = 5
SYMBOLS = r"[^#*$%&|<>]+"
# Character classes, each as what to remove so that only the class is left; the rest,
# mostly lower-case letters and spaces, is one more class.
CLASSES = {"upper": r"[^\p{Lu}]+", "digit": r"[^0-9]+", "symbol": SYMBOLS}


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules. Distances are Jensen-Shannon distances between 0 and 1."""

    min_words: int = 10
    max_repeat_percent: int = 20
    common_words: int = 12
    max_class_distance: float = 0.3
    max_word_distance: float = 0.24
    # Chance alone moves a text of 50 words about 0.2 from its language, one of 100 about 0.15.
    max_word_distance_short: float = 0.29
    min_chars_for_classes: int = 300
    min_words_for_common: int = 50
    short_words: int = 100
    min_reference_words: int = 5_000


def repeated_words(tokens: Column, n: int = REPEAT_WINDOW) -> Column:
    """Words inside ``n``-word windows that occur twice or more in the text.

    Sorting (hash, position) pairs puts equal windows side by side; texts whose windows
    are all different, most of them, skip the sort.
    """

    def covered(grams: Column) -> Column:
        def count(ranked: Column) -> Column:
            same = lambda p, i: F.coalesce(F.get(ranked, i)["h"] == p["h"], F.lit(False))
            twice = F.filter(ranked, lambda p, i: same(p, i + 1) | ((i > 0) & same(p, F.greatest(i - 1, F.lit(0)))))
            return let(
                F.sort_array(F.transform(twice, lambda p: p["at"])),
                lambda at: F.aggregate(
                    F.transform(at, lambda p, i: F.least(F.lit(n), F.coalesce(F.get(at, i + 1) - p, F.lit(n)))),
                    F.lit(0),
                    lambda a, b: a + b,
                ),
            )

        pairs = F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("at")))
        return F.when(F.size(F.array_distinct(grams)) < F.size(grams), let(F.sort_array(pairs), count)).otherwise(0)

    return let(ngram_hashes(tokens, n), covered).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def base_counts(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Word, symbol and repetition counts of every whole text, and the base rule."""
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = docs.withColumn("_words", words(F.col("text"))).withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long"),
            "n_dup_lines": repeated_lines(F.col("text")),
            "n_repeat_words": repeated_words(F.col("_words")),
        }
    )
    too_short = F.col("n_words") < rules.min_words
    repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    return counted.withColumn("base_failed", too_short | repetitive)


def with_rest(counts: Column, total: Column) -> Column:
    """The counts and, as one more bin, what they leave of the total."""
    left = lambda c: total - F.aggregate(c, F.lit(0.0), lambda a, b: a + b)
    return let(counts, lambda c: F.concat(c, F.array(F.greatest(left(c), F.lit(0.0)))))


def class_counts(text: Column) -> Column:
    """Characters of each class, in the order of ``CLASSES``, then all others."""
    text = F.coalesce(text, F.lit(""))
    counts = F.array(*[F.length(F.regexp_replace(text, p, "")).cast("double") for p in CLASSES.values()])
    return with_rest(counts, F.length(text).cast("double"))


def common_counts(tokens: Column, common: Column, n: int) -> Column:
    """How often each of the ``n`` common words occurs, then all other words."""
    size = F.size(tokens).cast("double")
    # Languages with fewer common words leave the last bins empty.
    each = F.array(*[size - F.size(F.array_remove(tokens, F.coalesce(F.get(common, k), F.lit("")))) for k in range(n)])
    return with_rest(each, size)


def jensen_shannon(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance of two histograms of the same bins; NULL if one is empty."""

    def distance(p: Column, q: Column) -> Column:
        def share(x: Column, other: Column) -> Column:
            return F.when(x > 0, x * F.log2(2 * x / (x + other))).otherwise(0.0)

        parts = F.zip_with(p, q, lambda a, b: share(a, b) + share(b, a))
        return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda a, b: a + b) / 2))

    def shares(counts: Column) -> Column:
        total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
        return let(total, lambda t: F.when(t > 0, F.transform(counts, lambda x: x / t)))

    return let(shares(counts), lambda p: let(shares(reference), lambda q: distance(p, q)))


def language_references(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """One row per language: its most common words and both pooled histograms.

    Everything is counted over all documents. The most common words come from mergeable
    frequent-item sketches, so no table of all words is shuffled.
    """
    bins = len(CLASSES) + 1
    classes = docs.select("lang", class_counts(F.col("text")).alias("c")).groupBy("lang").agg(
        F.array(*[F.sum(F.col("c")[i]) for i in range(bins)]).alias("class_reference")
    )
    tokens = docs.select("lang", F.explode(words(F.col("text"))).alias("word"))
    common = tokens.groupBy("lang").agg(
        F.count(F.lit(1)).cast("double").alias("all_words"),
        # Separators and numbers are no common words: ask for spare items, keep words.
        F.expr(f"approx_top_k(word, {3 * rules.common_words}, 10000)").alias("top"),
    )
    common = common.where(F.col("all_words") >= rules.min_reference_words).select(
        "lang",
        "all_words",
        F.slice(F.filter("top", lambda t: t["item"].rlike(r"^\p{L}+$")), 1, rules.common_words).alias("top"),
    )
    filled = F.transform(F.sequence(F.lit(0), F.lit(rules.common_words - 1)), lambda k: F.coalesce(F.get(F.col("top"), k)["count"], F.lit(0)).cast("double"))
    common = common.select("lang", F.col("top.item").alias("common"), with_rest(filled, F.col("all_words")).alias("common_reference"))
    return common.join(classes, common["lang"].eqNullSafe(classes["lang"]), "inner").drop(classes["lang"])


RESULTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "class_distance", "word_distance", "kept")


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add the counts, both distances and ``kept`` to every document."""
    references = materialize(language_references(docs, rules), "language-references").withColumnRenamed("lang", "_lang")
    judged = base_counts(whole_rows(docs, "text", "lang"), rules).join(references, F.col("lang").eqNullSafe(F.col("_lang")), "left")
    judged = judged.withColumns(
        {
            "class_distance": F.when(
                F.length("text") >= rules.min_chars_for_classes,
                jensen_shannon(class_counts(F.col("text")), F.col("class_reference")),
            ),
            "word_distance": F.when(
                F.col("n_words") >= rules.min_words_for_common,
                jensen_shannon(common_counts(F.col("_words"), F.col("common"), rules.common_words), F.col("common_reference")),
            ),
        }
    )
    max_word_distance = F.when(F.col("n_words") < rules.short_words, rules.max_word_distance_short).otherwise(rules.max_word_distance)
    usual = (F.coalesce("class_distance", F.lit(0.0)) <= rules.max_class_distance) & (
        F.coalesce("word_distance", F.lit(0.0)) <= max_word_distance
    )
    judged = judged.withColumn("kept", ~F.col("base_failed") & usual)
    return judged.select(*[F.col("document")[c].alias(c) for c in docs.columns if c not in RESULTS], *RESULTS)


def keep_good(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The documents that pass the rules, with all their columns as they are."""
    return judge_quality(whole_rows(docs, "text", "lang"), rules).where("kept").select("document.*")
