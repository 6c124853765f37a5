"""Shops that later fraud victims have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from score_audit.functions.outcomes import valid_label
from score_audit.functions.timeline import days_since_epoch
from score_audit.operators.joins import MAX_BROADCAST_KEYS
from score_audit.roles import DEFAULT_ROLES, Roles
from score_audit.sources.storage import materialize


def shops_before_fraud(df: DataFrame, roles: Roles = DEFAULT_ROLES, shop: str = "shop_id", max_broadcast_keys: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Customers and later fraud victims of every shop with a normal payment.

    A victim is a user with a fraud; what counts is their last normal payment at each shop
    before the first fraud. Each victim's first fraud time is written once and counted: up to
    ``max_broadcast_keys`` victims are sent to where payments are read, which then shuffle only
    after they are combined per user and shop. More victims are joined by a shuffle.

    Rows without a user, a time or a 0/1 label are left out; repeated rows change nothing.
    """
    user, time, label = F.col(roles.entity), F.col(roles.time), F.col(roles.label)
    rows = df.filter(user.isNotNull() & time.isNotNull() & valid_label(label))
    victims = materialize(rows.filter(label == 1).groupBy(roles.entity).agg(F.min(time).alias("_sa_fraud")), "victims")
    if victims.count() <= max_broadcast_keys:
        victims = F.broadcast(victims)

    normal = rows.filter(label == 0).select(roles.entity, shop, roles.time).join(victims, roles.entity, "left")
    visits = normal.groupBy(roles.entity, shop).agg(
        F.max("_sa_fraud").alias("_sa_fraud"), F.max(F.when(time < F.col("_sa_fraud"), time)).alias("_sa_last")
    )
    # At most one row per shop and user is left to compare.
    last_stop = F.max("_sa_last").over(Window.partitionBy(roles.entity))
    visits = visits.withColumn("_sa_last_stop", F.col("_sa_last") == last_stop)
    days = days_since_epoch(F.col("_sa_fraud")) - days_since_epoch(F.col("_sa_last"))
    shops = visits.groupBy(shop).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("_sa_last").alias("victims"),
        F.count_if("_sa_last_stop").alias("last_stop_victims"),
        F.avg(days).alias("mean_days_to_fraud"),
    )
    share = F.col("victims") / F.col("customers")
    return shops.select(shop, "customers", "victims", share.alias("victim_share"), "last_stop_victims", "mean_days_to_fraud")
