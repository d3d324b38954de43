"""Staging models: rename raw columns, aggregate to each table's grain and drop invalid spells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN_GROUP = "Unknown"


def has_valid_date_range() -> Column:
    """True for an activity row with ``from_date <= to_date``; null if either date is null."""
    return F.col("from_date") <= F.col("to_date")


def has_null_date() -> Column:
    """True for an activity row where either date is null."""
    return F.col("from_date").isNull() | F.col("to_date").isNull()


def has_reversed_dates() -> Column:
    """True for an activity row that ends before it starts."""
    return F.col("to_date") < F.col("from_date")


def stage_customers(customers: DataFrame) -> DataFrame:
    """Select registered customers, leaving their ``country`` values unchanged."""
    return customers.select("customer_id", F.col("customer_country").alias("country"))


def stage_acq_orders(acq_orders: DataFrame) -> DataFrame:
    """Return each customer's minimum acquisition group in byte order, or 'Unknown' if any is null."""
    group = F.col("taxonomy_business_category_group")
    acq_taxonomy = F.when(F.bool_or(group.isNull()), UNKNOWN_GROUP).otherwise(
        F.min(group)
    )
    return acq_orders.groupBy("customer_id").agg(acq_taxonomy.alias("acq_taxonomy"))


def stage_activity(activity: DataFrame) -> DataFrame:
    """Return activity rows with a valid date range, keeping duplicates."""
    return activity.filter(has_valid_date_range()).select(
        "customer_id", "subscription_id", "from_date", "to_date"
    )


def as_spells(activity: DataFrame) -> DataFrame:
    """Return valid activity rows as an interval DataFrame."""
    return stage_activity(activity).withColumnsRenamed(
        {"from_date": "start", "to_date": "end"}
    )
