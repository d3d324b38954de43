"""Customer and subscription dimension tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.dates import days_between, days_inclusive
from holdfast.functions.windows import cumulative_frame
from holdfast.models.staging import UNKNOWN_GROUP
from holdfast.operators.intervals import is_period_start
from holdfast.operators.joins import sort_merge_join, salted_join
from holdfast.operators.skew import HotKeys

# Columns needed to look up owner attributes and identify each owner's first subscription.
OWNERSHIP_COLUMNS = ("subscription_id", "customer_id", "subscription_start_date")
_FIRST_SUBSCRIPTION_ORDER = ("subscription_start_date", "subscription_id")


def enrich_customers(customers: DataFrame, acquisitions: DataFrame) -> DataFrame:
    """Join the staging models to get each registered customer's ``country`` and ``acq_taxonomy``.

    The right side is unique per customer, so Spark eliminates the join and its scan from any query
    that doesn't use the acquisition group.
    """
    enriched = sort_merge_join(customers, acquisitions, "customer_id", "left")
    return enriched.withColumn(
        "acq_taxonomy", F.coalesce("acq_taxonomy", F.lit(UNKNOWN_GROUP))
    )


def build_dim_customer(customers: DataFrame, periods: DataFrame) -> DataFrame:
    """Build ``dim_customer``. Only ``first_period_end`` requires merged intervals."""
    activity_dates = periods.groupBy("customer_id").agg(
        F.min("start").alias("first_activation_date"),
        F.trunc(F.min("start"), "month").alias("cohort_month"),
        F.max("end").alias("last_active_date"),
        F.min("end").alias("first_period_end"),
    )
    enriched = sort_merge_join(customers, activity_dates, "customer_id", "left")
    return enriched.withColumn(
        "is_ever_active", F.col("first_activation_date").isNotNull()
    )


def summarise_subscriptions(timelines: DataFrame, tolerance: int) -> DataFrame:
    """Compute the ``dim_subscription`` columns that depend only on a subscription's timeline."""
    is_restart = is_period_start(tolerance) & F.col("previous_end").isNotNull()
    gap_days = F.when(is_restart, days_between("previous_end", "start")).otherwise(0)
    lifespan_days = days_inclusive(F.min("start"), F.max("end"))
    return timelines.groupBy("subscription_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("start").alias("subscription_start_date"),
        F.max("end").alias("subscription_end_date"),
        lifespan_days.alias("lifespan_days"),
        (lifespan_days - F.sum(gap_days)).alias("active_days"),
        F.sum(gap_days).alias("gap_days"),
        F.max(gap_days).alias("longest_gap_days"),
        F.count_if(is_period_start(tolerance)).alias("active_period_count"),
        F.sum("spell_count").alias("spell_count"),
    )


def get_first_subscriptions(summaries: DataFrame) -> DataFrame:
    """Return each owner's ``first_subscription_id`` by start date, breaking ties by lowest id."""
    first_id = F.min(F.struct(*_FIRST_SUBSCRIPTION_ORDER))["subscription_id"]
    return summaries.groupBy("customer_id").agg(first_id.alias("first_subscription_id"))


def build_dim_subscription(
    summaries: DataFrame,
    customers: DataFrame,
    snapshot_date: date,
    hot_customers: HotKeys,
    in_place: bool = False,
) -> DataFrame:
    """Build ``dim_subscription`` by adding owner attributes and snapshot status to the summaries.

    With ``in_place``, rows stay partitioned by subscription and only ``OWNERSHIP_COLUMNS`` are
    shuffled by customer.
    """
    if in_place:
        # Rows with a null join key can't be joined back, so pack their other columns in a struct.
        value_cols = summaries.drop("subscription_id").columns
        payload = F.when(
            F.col("subscription_id").isNull(), F.struct(*value_cols)
        ).alias("carried")
        enriched = _with_owner_attributes(
            summaries.select(*OWNERSHIP_COLUMNS, payload), customers, hot_customers
        )
        owner_lookup = enriched.drop(*OWNERSHIP_COLUMNS[1:]).hint("shuffle_hash")
        df = summaries.join(owner_lookup, "subscription_id", "right")
        df = df.withColumns(
            {name: F.coalesce(name, f"carried.{name}") for name in value_cols}
        )
    else:
        df = _with_owner_attributes(summaries, customers, hot_customers)
    is_live = F.col("subscription_end_date") >= F.lit(snapshot_date)
    return df.withColumn("is_live_at_snapshot", is_live).drop("carried")


def _with_owner_attributes(
    subscriptions: DataFrame, customers: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add owner attributes and ``is_first_subscription`` in a single shuffle.

    A hot customer key can account for a large share of all subscriptions. To avoid skew, its first
    subscription is computed with an aggregate instead of a window, then added with a salted join.
    """

    def enrich_with_window(df: DataFrame) -> DataFrame:
        window = cumulative_frame(
            Window.partitionBy("customer_id").orderBy(*_FIRST_SUBSCRIPTION_ORDER)
        )
        first_id = F.when(
            F.col("customer_id").isNotNull(), F.first("subscription_id").over(window)
        )
        with_first_id = df.withColumn("first_subscription_id", first_id)
        return sort_merge_join(with_first_id, customers, "customer_id", "left")

    if hot_keys.exist:
        non_skewed, skewed = hot_keys.split(subscriptions)
        owners = sort_merge_join(
            get_first_subscriptions(skewed),
            hot_keys.split(customers)[1],
            "customer_id",
            "left",
        )
        enriched = enrich_with_window(non_skewed).unionByName(
            salted_join(skewed, owners, "customer_id", "left", hot_keys)
        )
    else:
        enriched = enrich_with_window(subscriptions)
    is_first = F.col("subscription_id") == F.col("first_subscription_id")
    return enriched.withColumn("is_first_subscription", is_first).drop(
        "first_subscription_id"
    )
