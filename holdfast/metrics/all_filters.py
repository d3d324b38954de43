"""Dashboard metrics for every combination of the country and group filters.

Counts are first aggregated by country and group in one pass over the data. Only these small
aggregates are then exploded into the filter combinations they match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.metrics.active_users import DAILY_NAMES
from holdfast.metrics.cohorts import pool_retention
from holdfast.metrics.counts import cohort_counts, customer_counts, monthly_counts
from holdfast.metrics.monthly import previous_mau
from holdfast.metrics.overview import kpi_columns
from holdfast.models.ownership import count_subscriptions
from holdfast.operators.totals import sum_by_group
from holdfast.params import ALL, DIMENSION_COLUMNS, NO_FILTER
from holdfast.session import materialise
from holdfast.warehouse import Source, Warehouse


def kpis_all_filters(spark: SparkSession, source: Source) -> DataFrame:
    """Return KPIs for every selectable filter combination, with 0 for those without customers."""
    warehouse = Warehouse.of(spark, source)
    holding_totals = sum_by_group(
        [warehouse.holdings().drop("customer_id")],
        [*DIMENSION_COLUMNS, "subscription_id"],
    )
    subscriptions = count_subscriptions(
        explode_filter_combinations(holding_totals), DIMENSION_COLUMNS
    )
    customers = explode_filter_combinations(
        customer_counts(warehouse, DIMENSION_COLUMNS)
    )
    totals = materialise(sum_by_group([customers, subscriptions], DIMENSION_COLUMNS))

    combinations = totals.agg(
        *[_collect_filter_options(dim).alias(dim) for dim in DIMENSION_COLUMNS]
    )
    for dim in DIMENSION_COLUMNS:
        combinations = combinations.withColumn(dim, F.explode(dim))
    return (
        combinations.join(totals, list(DIMENSION_COLUMNS), "left")
        .fillna(0)
        .select(*DIMENSION_COLUMNS, *kpi_columns())
    )


def monthly_metrics_all_filters(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly customer counts and churn rate for every filter combination."""
    counts = monthly_counts(Warehouse.of(spark, source), DIMENSION_COLUMNS)
    totals = sum_by_group(
        [explode_filter_combinations(counts)], [*DIMENSION_COLUMNS, "month"]
    )
    return totals.withColumn("churn_rate", F.try_divide("churned", previous_mau()))


def cohort_matrix_all_filters(
    spark: SparkSession, source: Source, max_tenure: int = 24
) -> DataFrame:
    """Return both retention rates by cohort and tenure for every filter combination."""
    counts = cohort_counts(Warehouse.of(spark, source), DIMENSION_COLUMNS)
    return pool_retention(
        explode_filter_combinations(counts),
        [*DIMENSION_COLUMNS, "cohort_month"],
        max_tenure,
    )


def active_users_daily_all_filters(spark: SparkSession, source: Source) -> DataFrame:
    """Return the daily trend per filter combination, cached in the snapshot's dashboard store."""
    warehouse = Warehouse.of(spark, source)
    name = "active_users_daily_all_filters"
    store = warehouse.dashboard_store("all")
    provenance = warehouse.provenance("active_users_daily")
    if not store.holds(name, provenance):
        daily_df = explode_filter_combinations(warehouse.table("active_users_daily"))
        totals = sum_by_group(
            [daily_df], [*DIMENSION_COLUMNS, "day"]
        ).withColumnsRenamed(DAILY_NAMES)
        store.replace(name, totals, provenance)
    return store.read(name)


def explode_filter_combinations(rows: DataFrame) -> DataFrame:
    """Explode each row into the filter combinations it matches (at most four).

    Null, empty and 'All' dimension values aren't selectable, so their rows appear only under 'All'.
    """
    for dim in DIMENSION_COLUMNS:
        all_only = F.array(F.lit(ALL))
        all_and_value = F.array(F.lit(ALL), dim)
        filter_values = F.when(~F.col(dim).isin(*NO_FILTER), all_and_value).otherwise(
            all_only
        )
        rows = rows.withColumn(dim, F.explode(filter_values))
    return rows


def _collect_filter_options(label: str) -> Column:
    """Aggregate the totals into a dimension's dropdown options: 'All' and values with customers."""
    values_with_customers = F.collect_set(
        F.when(F.col("ever_active") > 0, F.col(label))
    )
    return F.array_union(F.array(F.lit(ALL)), values_with_customers)
