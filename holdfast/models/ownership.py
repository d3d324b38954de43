"""Subscription ownership derived from raw activity rows, regardless of their dates.

A subscription should belong to one customer, and nearly all do. Their counts are additive across
customers, so only the few shared subscriptions need a distinct count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.measures import total
from holdfast.operators.joins import salted_join
from holdfast.operators.skew import HotKeys


def build_subscription_holders(activity: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Return one row per subscription and customer, with the pair's activity ``row_count``.

    ``lowest_holder`` and ``is_shared`` are subscription-level columns. They are computed with a
    window, or with an aggregate and a salted join when there are hot subscription keys.
    """
    pairs = activity.groupBy("subscription_id", "customer_id").agg(
        F.count("*").alias("row_count")
    )
    aggs = {
        "lowest_holder": F.min("customer_id"),
        "highest_holder": F.max("customer_id"),
    }
    if hot_keys.exist:
        holder_bounds = pairs.groupBy("subscription_id").agg(
            *[aggs[name].alias(name) for name in aggs]
        )
        holders = salted_join(pairs, holder_bounds, "subscription_id", hot=hot_keys)
    else:
        window = Window.partitionBy("subscription_id")
        holders = pairs.withColumns({name: aggs[name].over(window) for name in aggs})
    is_shared = F.col("lowest_holder") < F.col("highest_holder")
    return holders.withColumn("is_shared", is_shared).drop("highest_holder")


def aggregate_holdings(holders: DataFrame) -> DataFrame:
    """Pre-aggregate subscriptions per customer, ready to enrich for :func:`count_subscriptions`.

    Each customer has one row with their ``unshared`` subscription count, plus one row per shared
    subscription with its ``subscription_id``.
    """
    shared_id = F.when(F.col("is_shared"), F.col("subscription_id")).alias(
        "subscription_id"
    )
    unshared_count = F.count_if(~F.col("is_shared")).alias("unshared")
    return holders.groupBy("customer_id", shared_id).agg(unshared_count)


def count_subscriptions(holdings: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return distinct ``total_subscriptions`` per group, counting shared ones once in each group."""
    distinct_count = total("unshared") + F.count_distinct("subscription_id")
    return holdings.groupBy(*group_cols).agg(
        distinct_count.alias("total_subscriptions")
    )
