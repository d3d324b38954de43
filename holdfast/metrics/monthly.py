"""Monthly metrics for registered customers, excluding the partial snapshot month."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.dates import first_day_of
from holdfast.metrics.counts import monthly_counts
from holdfast.params import ALL_CUSTOMERS, Segment
from holdfast.warehouse import Source, Warehouse

SCORECARD_METRICS = ("mau", "new_customers", "churned", "reactivated")

# The business's second month: its churn rate is based on so few customers that it distorts charts.
LAUNCH_MONTHS = (date(2019, 2, 1),)


def monthly_metrics(
    spark: SparkSession, source: Source, segment: Segment = ALL_CUSTOMERS
) -> DataFrame:
    """Count active, never-churned, new, churned and reactivated customers per complete month.

    The counts reconcile: mau = previous mau + new_customers + reactivated - churned.
    """
    counts = monthly_counts(
        Warehouse.of(spark, source), (), segment, with_survival=True
    )
    return counts.orderBy("month")


def monthly_metrics_filtered(
    spark: SparkSession,
    source: Source,
    country: str = "Valdoria",
    group: str = "Skin Care",
) -> DataFrame:
    """Return monthly counts for one country and acquisition group.

    Defaults to the largest country and group. Pass 'All' to disable either filter.
    """
    return monthly_metrics(spark, source, Segment(country, group))


def monthly_scorecard(
    spark: SparkSession, source: Source, segment: Segment = ALL_CUSTOMERS
) -> DataFrame:
    """Return each metric's latest value, month-over-month percent change and 12-month history.

    The result is empty if fewer than two complete months are available.
    """
    warehouse = Warehouse.of(spark, source)
    lookback_start = first_day_of(warehouse.params.last_complete_month - 11)
    series = F.sort_array(F.collect_list(F.struct("month", "value")))["value"]
    current = F.element_at("last_12", -1)
    previous = F.element_at("last_12", -2)
    return (
        monthly_counts(warehouse, (), segment)
        .filter(F.col("month") >= lookback_start)
        .unpivot("month", list(SCORECARD_METRICS), "metric", "value")
        .groupBy("metric")
        .agg(F.max("month").alias("month"), series.alias("last_12"))
        .filter(F.size("last_12") >= 2)
        .select(
            "metric",
            "month",
            current.alias("current_value"),
            previous.alias("previous_value"),
            F.try_divide(100 * (current - previous), previous).alias("delta_pct"),
            "last_12",
        )
    )


def monthly_churn(
    spark: SparkSession,
    source: Source,
    segment: Segment = ALL_CUSTOMERS,
    skip_months: Sequence[date] = LAUNCH_MONTHS,
) -> DataFrame:
    """Return monthly churn and retention rates for customers active in the previous month."""
    retention_rate = F.try_divide(retained_customers(), previous_mau())
    return (
        monthly_counts(Warehouse.of(spark, source), (), segment)
        .filter((previous_mau() > 0) & ~F.col("month").isin(list(skip_months)))
        .select(
            "month",
            previous_mau().alias("active_prev"),
            retained_customers().alias("retained"),
            (1 - retention_rate).alias("churn_rate"),
            retention_rate.alias("retention_rate"),
        )
        .orderBy("month")
    )


def acquisition_by_month(
    spark: SparkSession, source: Source, segment: Segment = ALL_CUSTOMERS
) -> DataFrame:
    """Count new customers per complete month, omitting months with no acquisitions."""
    warehouse = Warehouse.of(spark, source)
    return (
        warehouse.customer_dates(segment)
        .filter(F.col("cohort_month") < first_day_of(warehouse.params.snapshot_month))
        .groupBy(F.col("cohort_month").alias("month"))
        .agg(F.count("*").alias("new_customers"))
        .orderBy("month")
    )


def mau_by_country(
    spark: SparkSession, source: Source, segment: Segment = ALL_CUSTOMERS
) -> DataFrame:
    """Count monthly active customers by country, treating a missing country as its own group."""
    counts = monthly_counts(Warehouse.of(spark, source), ["country"], segment)
    return counts.select("month", "country", "mau")


def retained_customers() -> Column:
    """Derive the number of customers retained from the previous month from monthly count columns."""
    return F.col("mau") - F.col("new_customers") - F.col("reactivated")


def previous_mau() -> Column:
    """Derive the previous month's MAU from monthly count columns."""
    return retained_customers() + F.col("churned")
