"""Business KPIs, overall and by acquisition group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.metrics.counts import customer_counts
from holdfast.models.ownership import count_subscriptions
from holdfast.operators.totals import sum_by_group
from holdfast.params import ALL, ALL_CUSTOMERS, DIMENSION_COLUMNS, Segment
from holdfast.session import create_small_df
from holdfast.warehouse import Source, Warehouse


def filter_options(spark: SparkSession, source: Source) -> DataFrame:
    """List dashboard country and group filters: 'All', then values from ever-active customers."""
    ever_active = Warehouse.of(spark, source).customer_dates().filter("is_ever_active")
    values = (
        ever_active.unpivot([], list(DIMENSION_COLUMNS), "dimension", "value")
        .dropna()
        .distinct()
    )
    # The window stays small because it ranks distinct filter values, not customer rows.
    position = F.row_number().over(Window.partitionBy("dimension").orderBy("value"))
    no_filter_rows = [(dimension, 0, ALL) for dimension in DIMENSION_COLUMNS]
    return (
        create_small_df(
            spark, no_filter_rows, "dimension string, position bigint, value string"
        )
        .unionByName(values.withColumn("position", position))
        .orderBy("dimension", "position")
    )


def kpis(
    spark: SparkSession, source: Source, segment: Segment = ALL_CUSTOMERS
) -> DataFrame:
    """Return a single row of customer, activation, subscription and recent activity KPIs.

    ``total_subscriptions`` comes from raw activity, so it includes subscriptions with only malformed
    rows. ``latest_mau`` covers the last complete month. ``active_window`` is the daily mart's value
    for the snapshot date, which excludes customers without a country.
    """
    return _compute_totals(Warehouse.of(spark, source), (), segment).select(
        *kpi_columns()
    )


def overview_by_group(
    spark: SparkSession, source: Source, segment: Segment = ALL_CUSTOMERS
) -> DataFrame:
    """Return customers, all-time subscriptions and latest MAU by acquisition group, largest first."""
    return (
        _compute_totals(Warehouse.of(spark, source), ["acq_taxonomy"], segment)
        .select(
            "acq_taxonomy",
            "registered",
            F.col("total_subscriptions").alias("subscriptions"),
            F.col("latest_mau").alias("mau"),
        )
        .orderBy(F.desc("registered"))
    )


def activation_by_group(
    spark: SparkSession, source: Source, segment: Segment = ALL_CUSTOMERS
) -> DataFrame:
    """Return the share of registered customers who ever subscribed, by acquisition group."""
    customers = Warehouse.of(spark, source).customer_dates(segment)
    counts = customers.groupBy("acq_taxonomy").agg(
        F.count("*").alias("registered"),
        F.count_if("is_ever_active").alias("ever_active"),
        F.count_if(~F.col("is_ever_active")).alias("never_active"),
    )
    return counts.withColumn(
        "activation_rate", F.try_divide("ever_active", "registered")
    )


def kpi_columns() -> list[Column | str]:
    """Return the KPI columns to select from customer counts and subscription totals."""
    activation_rate = F.coalesce(F.try_divide("ever_active", "registered"), F.lit(0.0))
    return [
        "registered",
        "ever_active",
        activation_rate.alias("activation_rate"),
        "total_subscriptions",
        "latest_mau",
        "active_window",
    ]


def _compute_totals(
    warehouse: Warehouse, group_cols: Sequence[str], segment: Segment
) -> DataFrame:
    subscriptions = count_subscriptions(warehouse.holdings(segment), group_cols)
    return sum_by_group(
        [customer_counts(warehouse, group_cols, segment), subscriptions], group_cols
    )
