"""Monthly, cohort and daily counts, computed directly from periods with a sweep-line algorithm.

These rollups avoid distinct counts and never explode customers into daily or monthly rows. In each
function, ``group_columns`` lists the label columns to group by.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import month_start
from holdfast.operators.sweep import Span, count_open_by_step
from holdfast.params import Params


def count_by_month(
    periods: DataFrame, group_columns: Sequence[str], last_month: int
) -> DataFrame:
    """Count active, surviving, new, churned and reactivated customers per month.

    ``periods`` must use month numbers rather than dates.
    """
    is_first_period = F.col("period_index") == 1
    is_reactivation = F.col("start") > F.col("previous_end") + 1
    spans = {
        "mau": Span.newly_covered(),
        "active_now_or_before": Span.newly_covered(window=2),
        "mau_survival": Span.whole().only_if(is_first_period),
        "new_customers": Span.at(F.col("start")).only_if(is_first_period),
        "reactivated": Span.at(F.col("start")).only_if(is_reactivation),
    }
    return count_open_by_step(periods, group_columns, spans, last=last_month).select(
        *group_columns,
        month_start("step").alias("month"),
        "mau",
        "mau_survival",
        "new_customers",
        (F.col("active_now_or_before") - F.col("mau")).alias("churned"),
        "reactivated",
    )


def count_by_cohort(
    periods: DataFrame, group_columns: Sequence[str], last_month: int
) -> DataFrame:
    """Compute cohort size and never-churned and total retained counts per cohort and tenure.

    ``periods`` must use month numbers rather than dates.
    """
    is_first_period = F.col("period_index") == 1
    spans = {
        "cohort_size": Span.since(F.col("start")).only_if(is_first_period),
        "retained_never_churned": Span.whole().only_if(is_first_period),
        "retained_total": Span.newly_covered(),
    }
    counts = count_open_by_step(
        periods.filter(has_country()),
        [*group_columns, "first_start"],
        spans,
        last=last_month,
    )
    return counts.select(
        *group_columns,
        month_start("first_start").alias("cohort_month"),
        (F.col("step") - F.col("first_start")).cast("long").alias("tenure"),
        *spans,
    )


def with_retention_rates(cohort_counts: DataFrame) -> DataFrame:
    """Add the never-churned and total retention rates to cohort counts."""
    return cohort_counts.withColumns(
        {
            "never_churned_retention": F.try_divide(
                "retained_never_churned", "cohort_size"
            ),
            "total_retention": F.try_divide("retained_total", "cohort_size"),
        }
    )


def count_customers_by_day(
    timelines: DataFrame, group_columns: Sequence[str], first_day: date, params: Params
) -> DataFrame:
    """Count customers active on each day and in its trailing window; 0 where country is null."""
    window_days_by_metric = {
        "daily_active_customers": 1,
        "active_customers_32d": params.active_window_days,
    }
    spans = {
        metric: Span.newly_covered(window_days, params.gap_tolerance_days).only_if(
            has_country()
        )
        for metric, window_days in window_days_by_metric.items()
    }
    counts = count_open_by_step(
        timelines, group_columns, spans, first=first_day, last=params.snapshot_date
    )
    return counts.withColumnRenamed("step", "day")


def count_subscriptions_by_day(
    timelines: DataFrame, group_columns: Sequence[str], params: Params
) -> DataFrame:
    """Count live subscriptions per day, excluding those whose owner has no country."""
    counts = count_open_by_step(
        timelines.filter(has_country()),
        group_columns,
        {"live_subscriptions": Span.newly_covered(tolerance=params.gap_tolerance_days)},
        first=params.daily_start_date,
        last=params.snapshot_date,
    )
    return counts.withColumnRenamed("step", "day")


def has_country() -> Column:
    """True if ``country`` is not null. Applied to cohort and daily counts, but not monthly counts."""
    return F.col("country").isNotNull()
