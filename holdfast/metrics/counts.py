"""Base aggregates for reports. ``group_cols`` lists the dimensions to group by.

Counts are aggregated from a mart when it is materialized. Otherwise they are computed directly from
the spells, which gives the same result and is cheaper than building the mart.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import first_day_of, last_day_of
from holdfast.models.fact import METRIC_FLAG_COLUMNS
from holdfast.models.rollups import count_by_month, has_country
from holdfast.operators.intervals import overlaps
from holdfast.operators.joins import sort_merge_join
from holdfast.operators.totals import sum_by_group
from holdfast.params import ALL_CUSTOMERS, Segment
from holdfast.warehouse import Warehouse


def customer_counts(
    warehouse: Warehouse,
    group_cols: Sequence[str] = (),
    segment: Segment = ALL_CUSTOMERS,
) -> DataFrame:
    """Return ``registered``, ``ever_active``, ``latest_mau`` and ``active_window`` counts."""
    if warehouse.is_stored("dim_customer", "fct_customer_month", "active_users_daily"):
        return _stored_customer_counts(warehouse, group_cols, segment)
    params = warehouse.params
    month = warehouse.params.last_complete_month
    activity = warehouse.coverage.groupBy("customer_id").agg(
        F.bool_or(overlaps(first_day_of(month), last_day_of(month))).alias("in_month"),
        F.bool_or(overlaps(params.window_start, params.snapshot_date)).alias(
            "in_window"
        ),
    )
    customers = sort_merge_join(
        warehouse.labels(segment), activity, "customer_id", "left"
    )
    return customers.groupBy(*group_cols).agg(
        F.count("*").alias("registered"),
        F.count("in_month").alias("ever_active"),
        F.count_if("in_month").alias("latest_mau"),
        F.count_if(F.col("in_window") & has_country()).alias("active_window"),
    )


def monthly_counts(
    warehouse: Warehouse,
    group_cols: Sequence[str] = (),
    segment: Segment = ALL_CUSTOMERS,
    *,
    with_survival: bool = False,
    with_partial_month: bool = False,
) -> DataFrame:
    """Return ``mau``, ``new_customers``, ``churned`` and ``reactivated`` per complete ``month``.

    ``mau_survival`` is optional because it is the only metric that requires merging spells at daily
    rather than monthly grain.
    """
    params = warehouse.params
    last_month = (
        params.snapshot_month if with_partial_month else params.last_complete_month
    )
    if warehouse.is_stored("fct_customer_month"):
        flags = warehouse.monthly_flags(segment).filter(
            F.col("month") <= first_day_of(last_month)
        )
        counts = _sum_counts(flags, [*group_cols, "month"], *METRIC_FLAG_COLUMNS)
    elif with_survival:
        counts = count_by_month(
            warehouse.month_periods(segment), group_cols, last_month
        )
    else:
        counts = count_by_month(
            warehouse.month_runs(last_month, segment), group_cols, last_month
        )
    return counts if with_survival else counts.drop("mau_survival")


def cohort_counts(
    warehouse: Warehouse,
    group_cols: Sequence[str] = (),
    segment: Segment = ALL_CUSTOMERS,
) -> DataFrame:
    """Return cohort size and both retained counts per ``cohort_month`` and ``tenure``."""
    if not warehouse.is_stored("cohort_retention"):
        return warehouse.sweep_cohorts(group_cols, segment)
    retention = segment.select(warehouse.table("cohort_retention"))
    count_cols = ("cohort_size", "retained_never_churned", "retained_total")
    return _sum_counts(retention, [*group_cols, "cohort_month", "tenure"], *count_cols)


def daily_customers(
    warehouse: Warehouse,
    group_cols: Sequence[str] = (),
    segment: Segment = ALL_CUSTOMERS,
    start_date: date | None = None,
) -> DataFrame:
    """Return ``daily_active_customers`` and ``active_customers_32d`` per ``day``."""
    mart_start = warehouse.params.daily_start_date
    start_date = start_date or mart_start
    if start_date < mart_start or not warehouse.is_stored("active_users_daily"):
        return warehouse.sweep_customers(group_cols, segment, start_date)
    daily = segment.select(warehouse.table("active_users_daily")).filter(
        F.col("day") >= start_date
    )
    return _sum_counts(
        daily, [*group_cols, "day"], "daily_active_customers", "active_customers_32d"
    )


def daily_subscriptions(
    warehouse: Warehouse,
    group_cols: Sequence[str] = (),
    segment: Segment = ALL_CUSTOMERS,
) -> DataFrame:
    """Return ``live_subscriptions`` per ``day``; groups with none may be omitted."""
    if not warehouse.is_stored("active_users_daily"):
        return warehouse.sweep_subscriptions(group_cols, segment)
    daily = segment.select(warehouse.table("active_users_daily"))
    return _sum_counts(daily, [*group_cols, "day"], "live_subscriptions")


def _stored_customer_counts(
    warehouse: Warehouse, group_cols: Sequence[str], segment: Segment
) -> DataFrame:
    params = warehouse.params
    grouped_customers = warehouse.customer_dates(segment).groupBy(*group_cols)
    monthly = monthly_counts(warehouse, group_cols, segment)
    latest_month = monthly.filter(
        F.col("month") == first_day_of(params.last_complete_month)
    )
    snapshot_counts = daily_customers(
        warehouse, group_cols, segment, params.snapshot_date
    )
    counts = [
        grouped_customers.agg(
            F.count("*").alias("registered"),
            F.count_if("is_ever_active").alias("ever_active"),
        ),
        latest_month.select(*group_cols, F.col("mau").alias("latest_mau")),
        snapshot_counts.select(
            *group_cols, F.col("active_customers_32d").alias("active_window")
        ),
    ]
    return sum_by_group(counts, group_cols)


def _sum_counts(
    df: DataFrame, group_cols: Sequence[str], *count_cols: str
) -> DataFrame:
    return sum_by_group([df.select(*group_cols, *count_cols)], group_cols)
