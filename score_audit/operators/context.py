"""What a user had done before each payment that the model got wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from score_audit.functions.outcomes import ERROR_KINDS
from score_audit.functions.timeline import micros_since_epoch
from score_audit.operators.outcomes import KIND
from score_audit.roles import DEFAULT_ROLES, Roles
from score_audit.sources.storage import materialize

HOUR = 3_600_000_000
DAY = 24 * HOUR


def error_context(classified: DataFrame, roles: Roles = DEFAULT_ROLES, payment: str = "txn_id", shop: str = "shop_id") -> DataFrame:
    """One row per misclassified payment, with what its user's strictly earlier ones were like.

    ``payment`` names each row; rows without a user or a time are left out. Earlier payments are
    added up within each hour of a user, and a small table holds the totals of the hours before.
    So a user with very many payments is spread over as many tasks as hours. The payments of
    the last 24 hours are those before the payment less those before the moment a day earlier, which
    joins the user's rows as one more point in time.
    """
    user, price = roles.entity, F.nanvl(F.col(roles.amount), F.lit(None).cast("double"))
    rows = classified.filter(F.col(user).isNotNull() & F.col(roles.time).isNotNull())
    wrong = F.coalesce(F.col(KIND).isin(*ERROR_KINDS), F.lit(False))
    own = [payment, shop, roles.time, roles.amount, roles.score, KIND]
    # Used several times below, with few of their columns.
    rows = materialize(rows.select(user, roles.label, *own), "known_payments")
    paid = rows.select(
        user, F.struct(*own).alias("_sa_own"), micros_since_epoch(F.col(roles.time)).alias("_sa_at"), wrong.alias("_sa_wrong"), F.lit(1).alias("_sa_n"),
        (F.col(roles.label) == 1).cast("int").alias("_sa_fraud"), price.alias("_sa_price"), F.col(roles.time).alias("_sa_time"),
    )
    day_before = rows.filter(wrong).select(user, F.struct(*own).alias("_sa_own"), (micros_since_epoch(F.col(roles.time)) - DAY).alias("_sa_at"), F.lit(True).alias("_sa_wrong"))
    points = paid.unionByName(day_before, allowMissingColumns=True).withColumn("_sa_hour", F.floor(F.col("_sa_at") / HOUR))

    # What is known of a set of payments, and how two sets are combined.
    totals = {"n": F.count("_sa_n"), "frauds": F.sum("_sa_fraud"), "priced": F.count("_sa_price"), "spent": F.sum("_sa_price"), "top": F.max("_sa_price"), "last": F.max("_sa_time")}
    combine = {k: F.max if k in ("top", "last") else F.sum for k in totals}
    before = Window.partitionBy(user, "_sa_hour").orderBy("_sa_at").rangeBetween(Window.unboundedPreceding, -1)
    within = points.select("*", *[t.over(before).alias(f"_sa_in_{k}") for k, t in totals.items()]).filter("_sa_wrong")
    earlier = Window.partitionBy(user).orderBy("_sa_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = points.groupBy(user, "_sa_hour").agg(*[t.alias(k) for k, t in totals.items()])
    hours = hours.select(user, "_sa_hour", *[combine[k](k).over(earlier).alias(f"_sa_to_{k}") for k in totals])
    both = lambda k: (F.col(f"_sa_in_{k}"), F.col(f"_sa_to_{k}"))
    joined = {k: F.greatest(*both(k)) if k in ("top", "last") else sum(F.coalesce(x, F.lit(0)) for x in both(k)) for k in totals}
    known = within.join(hours, [user, "_sa_hour"]).select(user, "_sa_own", "_sa_n", *[c.alias(k) for k, c in joined.items()])

    # Each payment's own point and the one a day earlier come together again.
    at_payment = lambda c: F.max(F.when(F.col("_sa_n") == 1, F.col(c))).alias(c)
    n_a_day_ago = F.max(F.when(F.col("_sa_n").isNull(), F.col("n"))).alias("_sa_ago")
    errors = known.groupBy(user, "_sa_own").agg(*[at_payment(k) for k in totals], n_a_day_ago).select("*", "_sa_own.*")
    shops = rows.groupBy(user, shop).agg(F.min(roles.time).alias("_sa_first"))
    first_there = shops.select(F.col(user).alias("_sa_user"), F.col(shop).alias("_sa_shop"), "_sa_first")
    errors = errors.join(first_there, (F.col(user) == F.col("_sa_user")) & (F.col(shop) == F.col("_sa_shop")), "left")
    return errors.select(
        payment, user, shop, roles.time, roles.amount, roles.score, KIND,
        F.col("n").alias("n_before"),
        (F.col("n") - F.col("_sa_ago")).alias("n_day_before"),
        F.col("frauds").cast("long").alias("frauds_before"),
        F.col("last").alias("last_before_ts"),
        F.try_divide("spent", "priced").alias("mean_price_before"),
        F.col("top").alias("max_price_before"),
        F.coalesce(F.col("_sa_first") >= F.col(roles.time), F.lit(True)).alias("new_shop"),
    )
