"""Jobs that publish a single model. Upstream models that aren't stored are computed on demand.

``source`` is an extract directory, or a :class:`~holdfast.warehouse.Warehouse` that sets the
parameters and target. Staging and period models are published as views with descriptions. Marts
are written as tables with descriptions, overwriting existing data, and the stored table is returned.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from holdfast.session import pinned
from holdfast.warehouse import Source, Warehouse


def stg_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Publish registered customers with standardised column names."""
    return Warehouse.of(spark, source).publish("stg_customers")


def stg_acq_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Publish one acquisition group per customer, with missing attribution as 'Unknown'."""
    return Warehouse.of(spark, source).publish("stg_acq_orders")


def stg_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Publish spells with non-null dates and ``from_date <= to_date``."""
    return Warehouse.of(spark, source).publish("stg_activity")


def customer_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Publish each customer's continuous periods, the basis for all retention metrics."""
    return Warehouse.of(spark, source).publish("customer_periods")


def subscription_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Publish each subscription's continuous periods, used to identify lapses."""
    return Warehouse.of(spark, source).publish("subscription_periods")


def customer_periods_tol1(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer periods with a one-day gap tolerance, so back-to-back renewals aren't churn."""
    return _with_one_day_gap_tolerance(Warehouse.of(spark, source)).table(
        "customer_periods"
    )


def subscription_periods_tol1(spark: SparkSession, source: Source) -> DataFrame:
    """Return subscription periods with a one-day gap tolerance, so only actual lapses split them."""
    return _with_one_day_gap_tolerance(Warehouse.of(spark, source)).table(
        "subscription_periods"
    )


def dim_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Write one row per registered customer with labels, cohort and first churn point."""
    return build_mart(Warehouse.of(spark, source), "dim_customer")


def dim_subscription(spark: SparkSession, source: Source) -> DataFrame:
    """Write one row per subscription with its owner, date range, active days and lapses."""
    return build_mart(Warehouse.of(spark, source), "dim_subscription")


def fct_customer_month(spark: SparkSession, source: Source) -> DataFrame:
    """Write one row per customer and month with activity, survival, churn and reactivation flags."""
    return build_mart(Warehouse.of(spark, source), "fct_customer_month")


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Write never-churned and total retention by cohort, country, acquisition group and tenure."""
    return build_mart(Warehouse.of(spark, source), "cohort_retention")


def active_users_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Write daily counts of active customers, recently active customers and live subscriptions."""
    return build_mart(Warehouse.of(spark, source), "active_users_daily")


def build_mart(warehouse: Warehouse, name: str) -> DataFrame:
    """Write a mart, register it with its descriptions and return the stored table."""
    # dim_subscription reads the summaries twice: for its rows and for each owner's first subscription.
    dfs_to_cache = (
        [warehouse.subscription_summaries] if name == "dim_subscription" else []
    )
    with pinned(*dfs_to_cache):
        warehouse.write(name)
    return warehouse.register(name)


def _with_one_day_gap_tolerance(warehouse: Warehouse) -> Warehouse:
    return warehouse.changed(params=replace(warehouse.params, gap_tolerance_days=1))
