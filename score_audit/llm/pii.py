"""Personal data: exact patterns, and secrets found by weak supervision.

E-mail addresses, IP addresses, payment cards and phone numbers have checkable forms and
are always reported. Secrets (keys, tokens, passwords) have none, so three weak labelers
vote on every string that might be one (long words with digits, and whatever an announcing
word and "=" or ":" assign): its shape, a list of words that announce secrets,
and the punctuation before it. Expectation-maximisation over the counts of their vote
patterns estimates how reliable each is, without any labels. A fourth labeler knows ordinary
words, numbers and dates ("Password: required"), which are no secrets whatever stands before
them. Both teach a logistic classifier over votes, length and digits, which decides on each
span. Only those counts, at most a few hundred rows whatever the input, reach Spark's driver
program.

Defined cases: NULL and empty texts have no spans; without candidates no secret is
reported; overlapping spans of different kinds are all reported, and masked once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from score_audit.llm.text import find_all, let, total, whole_rows

# Possessive repetition and look-behinds keep matching linear on long runs; \G lets a match
# start where the last one ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "secret")
CONTEXT_CHARS = 32
# Words that announce a secret.
ANNOUNCING = "access api auth bearer credential key passphrase passwd password private pwd secret session ssn token".split()
# Short ones also end ordinary words ("turkey:"), so they must begin a word or follow another.
_ANY = "|".join(ANNOUNCING)
_NAME = rf"(?:(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))(?i:(?:{_ANY})(?:{_ANY})?)|(?i:credential|passphrase|passwd|password|pwd|secret|ssn|token))"
# What a name assigns: all between quotes, or all up to white space but closing punctuation.
# The first two look-behinds only spare most places the third.
_ASSIGNED = (
    r"(?<=[=:\s\"'])(?<=[=:]\s{0,8}[\"']?)"
    rf"(?<={_NAME}[\"']?\s{{0,8}}[=:]{{1,2}}\s{{0,8}}[\"']?)"
    r"(?:(?<=\")(?!\")[^\"\\\r\n]*+(?:\\.[^\"\\\r\n]*+)*+(?=\")|(?<=')(?!')[^'\\\r\n]*+(?:\\.[^'\\\r\n]*+)*+(?=')"
    r"|(?:[^\s\"'=:]|(?<=\s)[=:])(?:\S*[^\s,;.)\]}\"'])?)"
)
# Anything assigned, or a word of 12 or more letters, digits, "_" or "-", with a digit.
CANDIDATE = rf"{_ASSIGNED}|(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{{12,}}+"
LABELERS = {
    "shape": r"^(?:[0-9a-f]{32,}|[0-9A-F]{32,}|(?:sk|pk|ghp|xox[abp])[-_].+|AKIA[0-9A-Z]{16})$",
    "list": rf"(?i)(?:{'|'.join(ANNOUNCING)})[^A-Za-z]*$",
    "punctuation": r"[=:]\s*[\"']?$",
}
# One plain word, a number, a time or a date.
ORDINARY = r"^(?:(?=.{1,14}$)\p{L}+(?<![\p{Ll}]\p{Lu}.{0,12})(?:['’-]\p{L}+)?|[0-9]{1,4}(?:[:.,/][0-9]{1,4}){0,2}%?|[0-9]{4}-[0-9]{2}-[0-9]{2})$"


def luhn_valid(digits: Column) -> Column:
    """Whether a short string of digits passes the Luhn check."""

    def worth(c: Column, i: Column) -> Column:
        d = c.cast("long")
        return F.when(i % 2 == 0, d).when(d < 5, 2 * d).otherwise(2 * d - 9)

    return total(F.transform(F.split(F.reverse(digits), ""), worth)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]+", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("bigint") <= 255, F.lit(False)))
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), luhn_valid(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def pattern_spans(text: Column, kind: str) -> Column:
    """Valid matches of one kind in a non-NULL text."""
    hint = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}.get(kind, text.rlike("[0-9]"))
    spans = F.when(hint, F.filter(find_all(text, PATTERNS[kind]), lambda s: _valid(kind, s["value"])))
    plain = F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return F.coalesce(plain, F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>"))


def candidates(text: Column) -> Column:
    """Possible secrets with ``traits``: the labelers' votes, whether the value is no ordinary
    one, then its length and digit share."""

    def judged(s: Column) -> Column:
        value, before = s["value"], s["before"]
        votes = [F.when((value if name == "shape" else before).rlike(p), "1").otherwise("0") for name, p in LABELERS.items()]
        votes.append(F.when(value.rlike(ORDINARY), "0").otherwise("1"))
        size = F.length(value)
        digits = F.length(F.regexp_replace(value, "[^0-9]+", ""))
        length = F.when(size < 20, "0").when(size < 32, "1").otherwise("2")
        share = F.when(digits * 5 < size, "0").when(digits * 5 < 4 * size, "1").otherwise("2")
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), F.concat(*votes, length, share).alias("traits"))

    return F.when(text.rlike("[0-9=:]"), F.transform(find_all(text, CANDIDATE, CONTEXT_CHARS), judged))


@dataclass(frozen=True)
class LabelModel:
    """What expectation-maximisation learned: the share of secrets and, for each labeler,
    how often it votes for a secret and for anything else."""

    prior: float
    hits: tuple[float, ...]
    false_alarms: tuple[float, ...]

    def belief(self, votes: str) -> float:
        """Probability that a candidate with these votes is a secret."""
        yes, no = self.prior, 1 - self.prior
        for v, hit, alarm in zip(votes, self.hits, self.false_alarms, strict=True):
            yes *= hit if v == "1" else 1 - hit
            no *= alarm if v == "1" else 1 - alarm
        return yes / (yes + no)


def fit_label_model(counts: dict[str, int], rounds: int = 100) -> LabelModel:
    """Estimate the labelers' reliabilities from how often each vote pattern occurs.

    It starts from labelers that are mostly right and adds a few such votes to the counts,
    so that it stays defined, and the right way round, on few candidates.
    """
    n = len(LABELERS)
    model = LabelModel(0.5, (0.8,) * n, (0.1,) * n)
    for _ in range(rounds):
        weights = {v: c * model.belief(v) for v, c in counts.items()}
        yes, all_ = sum(weights.values()), sum(counts.values())
        hits = tuple((sum(w for v, w in weights.items() if v[i] == "1") + 8) / (yes + 10) for i in range(n))
        alarms = tuple((sum(c - weights[v] for v, c in counts.items() if v[i] == "1") + 1) / (all_ - yes + 10) for i in range(n))
        model = LabelModel((yes + 1) / (all_ + 2), hits, alarms)
    return model


def train_span_classifier(counts: dict[str, int], steps: int = 50) -> set[str]:
    """Traits that a logistic classifier calls secret.

    It learns the label model's beliefs, and that ordinary values are no secrets. Each kind
    of candidate weighs as the logarithm of its count, so none drowns a rare one.
    """
    if not counts:
        return set()
    n = len(LABELERS)
    votes: dict[str, int] = {}
    for traits, c in counts.items():
        if traits[n] == "1":
            votes[traits[:n]] = votes.get(traits[:n], 0) + c
    model = fit_label_model(votes)
    kinds = sorted(counts)
    belief = np.array([model.belief(t[:n]) if t[n] == "1" else 0.0 for t in kinds])
    weight = np.log1p([counts[t] for t in kinds])
    values = np.array([[int(v) for v in t] for t in kinds])
    # Votes as they are; of each other trait, whether it has its lowest or highest value.
    facts = np.column_stack([np.ones(len(kinds)), values[:, : n + 1], values[:, n + 1 :] == 0, values[:, n + 1 :] == 2]).astype(float)
    factors = np.zeros(facts.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-facts @ factors))
        slope = facts.T @ (weight * (belief - p)) - 0.01 * factors
        bend = (facts.T * (weight * p * (1 - p))) @ facts + 0.01 * np.eye(len(factors))
        step = np.linalg.solve(bend, slope)
        # Full steps may overshoot where the kinds are far apart.
        factors += step / max(1.0, np.abs(step).max())
    return {t for t, s in zip(kinds, facts @ factors, strict=True) if s > 0}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``base_spans`` (checked patterns) and ``spans`` (with secrets), both arrays of
    ``kind``, ``start``, ``end`` in code points, ordered by kind, then start. They replace
    columns of these names."""
    text = F.coalesce(F.col("text"), F.lit(""))
    seen = docs.select(F.explode(candidates(text)["traits"]).alias("traits")).groupBy("traits").count()
    secret = sorted(train_span_classifier({r["traits"]: r["count"] for r in seen.collect()}))

    def added(base: Column) -> Column:
        # A secret may hold what looks like an address; only one inside a checked span is known already.
        free = lambda s: ~F.exists(base, lambda b: (b["start"] <= s["start"]) & (s["end"] <= b["end"]))
        chosen = F.filter(candidates(text), lambda s: s["traits"].isin(secret) & free(s))
        named = F.transform(chosen, lambda s: F.struct(F.lit("secret").alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
        return F.coalesce(F.concat(base, named), base)

    found = docs.withColumn("base_spans", F.concat(*[pattern_spans(text, kind) for kind in PATTERNS]))
    return found.withColumn("spans", let(F.col("base_spans"), added) if secret else F.col("base_spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace every span by its kind in angle brackets; other columns stay as they are."""

    def step(done: Column, s: Column) -> Column:
        # A span that starts inside the one before it only lengthens what is left out.
        gap = F.substring(F.col("text"), (done["at"] + 1).cast("int"), F.greatest(s["start"] - done["at"], F.lit(0)).cast("int"))
        name = F.when(s["start"] >= done["at"], F.concat(F.lit("<"), s["kind"], F.lit(">"))).otherwise("")
        return F.struct(F.concat(done["text"], gap, name).alias("text"), F.greatest(done["at"], s["end"]).alias("at"))

    in_order = F.sort_array(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))
    rest = lambda done: F.concat(done["text"], F.substr(F.col("text"), (done["at"] + 1).cast("int")))
    masked = F.when(F.size("spans") > 0, F.aggregate(in_order, start, step, rest)).otherwise(F.col("text"))
    found = find_personal_data(whole_rows(docs, "text"))
    return found.select(*[masked.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in docs.columns])


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
