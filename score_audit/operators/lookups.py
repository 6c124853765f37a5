"""Answering analysts' review requests: one user, an outcome filter and a threshold each.

A request names a user exactly as typed (case and spaces matter), a comma list of
outcomes (or ALL / nothing) and a threshold (0.5 when missing). Whether the user has a
row of a listed outcome at the request's threshold follows from four per-user scores:
a false positive exists at t when the highest label-0 score reaches t, a true negative
when the lowest label-0 score is below t, and likewise for label-1 rows. So one
aggregation per requested user answers every request for that user.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from score_audit.functions.outcomes import outcome_at, score_missing
from score_audit.functions.text import requested_kinds
from score_audit.operators.entities import history_segments
from score_audit.operators.joins import MAX_BROADCAST_KEYS, keep_matching
from score_audit.operators.ordering import sequence_over_time
from score_audit.operators.outcomes import KIND, classify_outcomes, highlight_errors
from score_audit.roles import DEFAULT_ROLES, Roles, orderable_columns
from score_audit.sources.storage import materialize

DEFAULT_THRESHOLD = 0.5
# Histories as of a request's time are kept in blocks of so many rows. Of a request, one row
# for each block is written instead of one for each payment.
BLOCK_ROWS = 1024
BLOCK = "_sa_block"
# So many requests for one user are answered together where each gets its own folder.
REQUESTS_TOGETHER = 8


def parse_requests(lookups: DataFrame, default_threshold: float = DEFAULT_THRESHOLD, known_at: str | None = None) -> DataFrame:
    """request_id, user_id, the threshold to use, and the parsed outcome request; with the
    column ``known_at`` also the time of the request."""
    t = F.col("threshold")
    threshold = F.coalesce(t, F.lit(default_threshold))
    return lookups.select(
        "request_id",
        F.col("user_id").alias("_sa_req_user"),
        threshold.alias("_sa_t"),
        requested_kinds(F.col("outcome")).alias("_sa_ask"),
        *([F.col(known_at).alias("_sa_known_at")] if known_at else []),
    )


def requested_rows(payments: DataFrame, requests: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Payments of the users some request names (exact match), each user once."""
    users = requests.select(F.col("_sa_req_user").alias(roles.entity))
    return keep_matching(payments, users, [roles.entity]).select(*payments.columns)


def _extreme_scores(roles: Roles) -> list[Column]:
    """Aggregates that tell which outcomes some row has, whatever the threshold."""
    label, score = F.col(roles.label), F.col(roles.score)
    usable = ~F.coalesce(score_missing(score), F.lit(True))
    return [
        F.max(F.when(usable & (label == 0), score)).alias("_sa_max0"),
        F.min(F.when(usable & (label == 0), score)).alias("_sa_min0"),
        F.max(F.when(usable & (label == 1), score)).alias("_sa_max1"),
        F.min(F.when(usable & (label == 1), score)).alias("_sa_min1"),
    ]


def user_score_stats(rows: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Per user: row count, chart extents, and extreme scores of label-0 and label-1 rows."""
    return rows.groupBy(roles.entity).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.min(roles.time).alias("first_ts"),
        F.max(roles.time).alias("last_ts"),
        F.min(roles.amount).alias("min_price"),
        F.max(roles.amount).alias("max_price"),
        *_extreme_scores(roles),
    )


def _has_kind(kind: Column, t: Column) -> Column:
    return (
        F.when(kind == "FP", F.col("_sa_max0") >= t)
        .when(kind == "TN", F.col("_sa_min0") < t)
        .when(kind == "TP", F.col("_sa_max1") >= t)
        .when(kind == "FN", F.col("_sa_min1") < t)
    )


def _has_listed() -> Column:
    kinds = F.col("_sa_ask")["kinds"]
    return F.coalesce(F.exists(kinds, lambda k: F.coalesce(_has_kind(k, F.col("_sa_t")), F.lit(False))), F.lit(False))


def _qualifies(known: Column) -> Column:
    ask = F.col("_sa_ask")
    return F.when(ask["mode"] == "all", known).when(ask["mode"] == "list", known & _has_listed()).otherwise(F.lit(False))


def resolve_requests(requests: DataFrame, rows: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Every parsed request with its user's stats, ``known`` (the user has payments) and
    ``qualifies``; ``rows`` holds the requested users' payments."""
    stats = user_score_stats(rows, roles)
    joined = requests.join(stats, requests["_sa_req_user"] == stats[roles.entity], "left")
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0)).cast("long")
    return joined.withColumn("n_rows", n_rows).withColumn("known", n_rows > 0).withColumn("qualifies", _qualifies(n_rows > 0))


def _resolved(lookups: DataFrame, payments: DataFrame, roles: Roles) -> DataFrame:
    requests = parse_requests(lookups)
    return resolve_requests(requests, requested_rows(payments, requests, roles), roles)


def qualifying_histories(lookups: DataFrame, payments: DataFrame, roles: Roles) -> tuple[DataFrame, DataFrame]:
    """Qualifying requests with their users' numbers of payments, and these payments, each user once.

    Payments are searched for requested users once; the few found are written, and both
    the decision and the histories read them from there.
    """
    requests = parse_requests(lookups)
    rows = materialize(requested_rows(payments, requests, roles), "requested_rows")
    qualifying = resolve_requests(requests, rows, roles).filter("qualifies")
    qualifying = qualifying.select("request_id", "_sa_req_user", "_sa_t", F.col("n_rows").alias("_sa_n"))
    qualifying = materialize(qualifying, "qualifying_requests")
    return qualifying, requested_rows(rows, qualifying, roles)


def for_each_request(
    histories: DataFrame, qualifying: DataFrame, roles: Roles = DEFAULT_ROLES, by_request: bool = False
) -> DataFrame:
    """Numbered rows of users, repeated for every qualifying request of their user.

    A few histories may give nearly all rows, and little data very many. So rows are dealt
    out one by one, to as many tasks as the result needs, and meet the requests there. Tasks
    grow in number and in size: 18 make a million rows, 1,008 make ten billion.

    With ``by_request`` a task makes long stretches of few requests, for writers that give each
    request its own folder. Rows are dealt out again for it before they are repeated, once for
    ``REQUESTS_TOGETHER`` requests.
    """
    n_requests, n_rows = qualifying.agg(F.count(F.lit(1)), F.coalesce(F.sum("_sa_n"), F.lit(0))).first()
    tasks = 8 + math.isqrt(n_rows) // 100
    if by_request:
        qualifying = _grouped(qualifying)
    if n_requests <= MAX_BROADCAST_KEYS:
        histories = histories.repartition(tasks, roles.entity, "seq")
        qualifying = F.broadcast(qualifying)
    matched = histories.join(qualifying, histories[roles.entity] == qualifying["_sa_req_user"])
    if by_request:
        placed = matched.repartitionByRange(tasks, roles.entity, "_sa_group", "seq")
        matched = placed.select(*histories.columns, F.inline("_sa_requests"))
    return matched


def _grouped(qualifying: DataFrame) -> DataFrame:
    """Requests in lists of up to ``REQUESTS_TOGETHER`` for the same user."""
    nth = F.row_number().over(Window.partitionBy("_sa_req_user").orderBy("request_id"))
    group = F.floor((nth - 1) / REQUESTS_TOGETHER).alias("_sa_group")
    numbered = qualifying.select("_sa_req_user", group, F.struct("request_id", "_sa_t").alias("_sa_request"))
    return numbered.groupBy("_sa_req_user", "_sa_group").agg(F.collect_list("_sa_request").alias("_sa_requests"))


def lookup_resolution(lookups: DataFrame, payments: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """One row per request: does the typed id name a known user, its payment count, and
    whether the request qualifies for review."""
    return _resolved(lookups, payments, roles).select("request_id", "known", "n_rows", "qualifies")


def lookup_history_extents(lookups: DataFrame, payments: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Chart frame of each qualifying request's user: row count, time and price range."""
    return _resolved(lookups, payments, roles).filter("qualifies").select(
        "request_id", "n_rows", "first_ts", "last_ts", F.col("min_price").cast("double"), F.col("max_price").cast("double")
    )


def _review_columns(classified: DataFrame, roles: Roles) -> DataFrame:
    return classified.select(
        "request_id",
        "seq",
        *[c for c in ("txn_id",) if c in classified.columns],
        roles.entity,
        roles.time,
        roles.amount,
        roles.label,
        roles.score,
        "predicted_label",
        KIND,
        "highlight",
    )


def lookup_history_review(
    lookups: DataFrame, payments: DataFrame, roles: Roles = DEFAULT_ROLES, by_request: bool = False
) -> DataFrame:
    """Each qualifying request's whole classified history of its user, at the request's
    threshold, numbered by time, with red/blue error highlights.

    Histories are numbered once per user of a qualifying request, then matched to that user's requests.
    ``by_request`` keeps a request's rows together, see ``for_each_request``.
    """
    qualifying, rows = qualifying_histories(lookups, payments, roles)
    numbered = sequence_over_time(rows, roles.entity, roles.time, roles.history_order(orderable_columns(rows)))
    matched = for_each_request(numbered, qualifying, roles, by_request)
    classified = highlight_errors(classify_outcomes(matched, roles, F.col("_sa_t")))
    return _review_columns(classified, roles)


def lookup_history_segments(lookups: DataFrame, payments: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """History-chart segments of each qualifying request's user."""
    qualifying, rows = qualifying_histories(lookups, payments, roles)
    matched = for_each_request(history_segments(rows, roles), qualifying, roles)
    return matched.select("request_id", "seq", "start_ts", "end_ts", "start_price", "end_price", "segment_class")


def history_blocks(payments: DataFrame, requests: DataFrame, roles: Roles = DEFAULT_ROLES, arrival: str = "ingest_ts") -> DataFrame:
    """Histories of the users some request names, each user once, in blocks of up to
    ``BLOCK_ROWS`` rows in order; each block with its last arrival and extreme scores."""
    rows = requested_rows(payments.filter(F.col(arrival).isNotNull()), requests, roles)
    numbered = sequence_over_time(rows, roles.entity, roles.time, roles.history_order(orderable_columns(rows)))
    kept = ["seq", arrival, *[c for c in ("txn_id",) if c in rows.columns], roles.time, roles.amount, roles.label, roles.score]
    placed = _spread(numbered.withColumn(BLOCK, F.floor((F.col("seq") - 1) / BLOCK_ROWS)), [roles.entity, BLOCK])
    packed = F.sort_array(F.collect_list(F.struct(*dict.fromkeys(kept))))
    return placed.groupBy(roles.entity, BLOCK).agg(packed.alias("_sa_rows"), F.max(arrival).alias("_sa_arrived"), *_extreme_scores(roles))


def _spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Dealt by keys to all tasks: a few small rows may stand for very many."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def _known_rows(arrival: str) -> Column:
    """A block's rows that had arrived when the request was made."""
    known_at = F.col("_sa_known_at")
    some = F.filter("_sa_rows", lambda r: r[arrival] <= known_at)
    return F.when(F.col("_sa_arrived") <= known_at, F.col("_sa_rows")).otherwise(some)


def answer_requests(requests: DataFrame, blocks: DataFrame, roles: Roles = DEFAULT_ROLES, arrival: str = "ingest_ts") -> DataFrame:
    """For each request that qualifies by what had arrived when it was made: the blocks it
    gets rows from, and how many rows it gets from earlier ones."""
    if requests.count() <= MAX_BROADCAST_KEYS:
        requests = F.broadcast(requests)
    t, known_at, ask = F.col("_sa_t"), F.col("_sa_known_at"), F.col("_sa_ask")
    asked = lambda r: (r[arrival] <= known_at) & F.array_contains(ask["kinds"], outcome_at(r[roles.label], r[roles.score], t))
    listed = F.when(F.col("_sa_arrived") <= known_at, _has_listed()).otherwise(F.exists("_sa_rows", lambda r: F.coalesce(asked(r), F.lit(False))))
    wanted = F.when(ask["mode"] == "all", F.lit(True)).when(ask["mode"] == "list", listed).otherwise(F.lit(False))
    matched = blocks.join(requests, blocks[roles.entity] == requests["_sa_req_user"])
    counted = matched.select(
        "request_id", roles.entity, BLOCK, "_sa_t", "_sa_known_at", F.size(_known_rows(arrival)).alias("_sa_n"), wanted.alias("_sa_wanted")
    ).filter("_sa_n > 0")
    request = Window.partitionBy("request_id")
    earlier = F.sum("_sa_n").over(request.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1))
    placed = counted.withColumns({"_sa_earlier": F.coalesce(earlier, F.lit(0)), "_sa_qualifies": F.max("_sa_wanted").over(request)})
    return placed.filter("_sa_qualifies").drop("_sa_n", "_sa_wanted", "_sa_qualifies")


def answered_histories(
    answers: DataFrame, blocks: DataFrame, roles: Roles = DEFAULT_ROLES, arrival: str = "ingest_ts", within: tuple[str, ...] = ()
) -> DataFrame:
    """The rows that answers stand for, classified at the request's threshold and numbered.

    Answers belong to the blocks with the same values of ``within``. Rows are made where they
    are used: none is sorted, shuffled or written here.
    """
    keys = [*within, roles.entity, BLOCK]
    matched = _spread(answers, keys).join(_spread(blocks, keys), keys)
    rows = matched.select("request_id", roles.entity, "_sa_t", "_sa_earlier", F.posexplode(_known_rows(arrival)).alias("_sa_at", "_sa_row"))
    seq = (F.col("_sa_earlier") + F.col("_sa_at") + 1).cast("long").alias("seq")
    fields = [f for f in blocks.schema["_sa_rows"].dataType.elementType.names if f != "seq"]
    numbered = rows.select("request_id", seq, roles.entity, "_sa_t", *[F.col("_sa_row")[f].alias(f) for f in fields])
    return _review_columns(highlight_errors(classify_outcomes(numbered, roles, F.col("_sa_t"))), roles)


def lookup_history_as_of(
    lookups: DataFrame,
    payments: DataFrame,
    roles: Roles = DEFAULT_ROLES,
    known_at: str = "requested_at",
    arrival: str = "ingest_ts",
) -> DataFrame:
    """Each qualifying request's classified history as it was known when the request was
    made: only payments that had arrived by then count, for qualifying and for the rows."""
    requests = materialize(parse_requests(lookups, known_at=known_at), "requests")
    blocks = materialize(history_blocks(payments, requests, roles, arrival), "history_blocks")
    answers = materialize(answer_requests(requests, blocks, roles, arrival), "answers")
    return answered_histories(answers, blocks, roles, arrival)
