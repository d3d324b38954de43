"""Fact table at customer-month grain.

The table has several times as many rows as there are spells. All shuffles therefore run on
*holding levels*, the month intervals in which a customer's subscription count is constant.
Intervals are exploded into monthly rows only in the final step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import month_number, month_start
from holdfast.models.periods import (
    CUSTOMER_KEY,
    SUBSCRIPTION_KEY,
    bridges_gaps,
    to_month_intervals,
)
from holdfast.operators.coverage import get_covered_intervals
from holdfast.operators.intervals import merge_intervals
from holdfast.operators.joins import sort_merge_join
from holdfast.operators.sweep import Span, count_open_by_interval
from holdfast.operators.totals import union_all

# Maps each monthly metric to its flag column. The fact table has one row per customer and month, so
# counting flags gives distinct customer counts.
METRIC_FLAG_COLUMNS = {
    "mau": "has_active_subscription",
    "mau_survival": "has_continuous_active_subscription",
    "new_customers": "is_new_customer",
    "churned": "has_churned_this_month",
    "reactivated": "has_reactivated_subscription_this_month",
}


def holding_levels(spells: DataFrame, last_month: int, tolerance: int) -> DataFrame:
    """Split each customer's months since activation into intervals of constant subscription count.

    Returns ``customer_id``, the month numbers ``start`` and ``end``, the distinct
    ``subscriptions`` count, and ``is_active``; ``subscriptions_before`` and ``was_active`` describe
    the month before ``start``. Customer periods are needed only when the gap tolerance is large
    enough to keep a customer active through a month with no subscriptions.
    """
    coverage = get_covered_intervals(
        to_month_intervals(spells), CUSTOMER_KEY + SUBSCRIPTION_KEY, last_month
    )
    intervals = coverage
    spans = {"subscriptions": Span.whole()}
    activity_col = "subscriptions"
    if bridges_gaps(tolerance):
        periods = to_month_intervals(merge_intervals(spells, CUSTOMER_KEY, tolerance))
        intervals = union_all([coverage, periods.select(*CUSTOMER_KEY, "start", "end")])
        is_period = F.col("subscription_id").isNull()
        spans = {
            "subscriptions": Span.whole().only_if(~is_period),
            "periods": Span.whole().only_if(is_period),
        }
        activity_col = "periods"
    return count_open_by_interval(
        intervals, CUSTOMER_KEY, spans, last=last_month
    ).select(
        *CUSTOMER_KEY,
        "start",
        "end",
        "subscriptions",
        "subscriptions_before",
        (F.col(activity_col) > 0).alias("is_active"),
        (F.col(f"{activity_col}_before") > 0).alias("was_active"),
    )


def build_fct_customer_month(
    intervals: DataFrame, customers: DataFrame, start_month: Column | None = None
) -> DataFrame:
    """The ``fct_customer_month`` model, from holding levels and rows of ``dim_customer``.

    With ``since``, only each customer's months from that one on.
    """
    df = sort_merge_join(intervals, customers, "customer_id")
    first_month = F.col("start")
    if start_month is not None:
        df = df.filter(F.col("end") >= start_month)
        first_month = F.greatest("start", start_month)
    month = F.col("month")
    is_active = F.col("is_active")
    was_active = F.col("was_active")
    is_new = month == F.col("cohort")
    is_interval_start = month == F.col("start")
    return (
        df.withColumn("cohort", month_number("cohort_month"))
        .withColumn("first_churn", month_number("first_period_end") + 1)
        .withColumn("month", F.explode(F.sequence(first_month, "end")))
        .withColumns(
            {
                "calendar_month": month_start(month),
                "months_since_acquisition": month - F.col("cohort"),
                "has_active_subscription": is_active,
                "has_continuous_active_subscription": month < F.col("first_churn"),
                "active_subscription_count": F.col("subscriptions"),
                "is_new_customer": is_new,
                "has_reactivated_subscription_this_month": (
                    is_interval_start & is_active & ~was_active & ~is_new
                ),
                "has_churned_this_month": is_interval_start & was_active & ~is_active,
            }
        )
    )
