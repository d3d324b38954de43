"""Continuous customer and subscription periods at daily and monthly grain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.dates import month_number
from holdfast.functions.windows import full_partition_frame, preceding_frame
from holdfast.operators.coverage import get_covered_intervals
from holdfast.operators.intervals import (
    sessionize_intervals,
    interval_window,
    longest_per_start,
    merge_intervals,
    is_period_start,
    period_index,
    previous_end,
)
from holdfast.operators.skew import HotKeys
from holdfast.operators.totals import union_all

CUSTOMER_KEY = ("customer_id",)
SUBSCRIPTION_KEY = ("subscription_id",)

_DATE_COLUMNS = ("start", "end", "previous_end", "next_start", "first_start")
_INTERVAL_COLUMN_MAP = {
    "subscription_period_start": "start",
    "subscription_period_end": "end",
    "active_period_start": "start",
    "active_period_end": "end",
}


def bridges_gaps(tolerance: int) -> bool:
    """Return whether periods merged with this gap tolerance can include days outside any spell."""
    return tolerance > 1


def to_customer_periods(periods: DataFrame) -> DataFrame:
    """Map merged customer intervals to the ``customer_periods`` schema."""
    return periods.select(
        "customer_id",
        "period_index",
        F.col("start").alias("subscription_period_start"),
        F.col("end").alias("subscription_period_end"),
        (F.col("period_index") == 1).alias("is_first_subscription_period"),
    )


def as_intervals(periods: DataFrame) -> DataFrame:
    """Rename the date columns of either period model to ``start`` and ``end``."""
    return periods.withColumnsRenamed(_INTERVAL_COLUMN_MAP)


def extend_customer_periods(
    existing_periods: DataFrame, spells: DataFrame, tolerance: int
) -> DataFrame:
    """Merge new spells into existing ``customer_periods`` rows.

    Each period already summarises its source spells, so they don't need to be read again.
    """
    intervals = [
        df.select(*CUSTOMER_KEY, "start", "end")
        for df in (as_intervals(existing_periods), spells)
    ]
    return to_customer_periods(
        merge_intervals(union_all(intervals), CUSTOMER_KEY, tolerance)
    )


def to_month_intervals(intervals: DataFrame) -> DataFrame:
    """Convert the date columns of spells or periods to month numbers."""
    date_columns = [name for name in _DATE_COLUMNS if name in intervals.columns]
    return intervals.withColumns({name: month_number(name) for name in date_columns})


def active_month_runs(intervals: DataFrame, last_month: int) -> DataFrame:
    """Return each customer's periods of consecutive active months through ``last_month``."""
    covered_intervals = get_covered_intervals(
        to_month_intervals(intervals), CUSTOMER_KEY, last_month
    )
    return sessionize_intervals(covered_intervals, CUSTOMER_KEY, tolerance=1)


def subscription_owners(spells: DataFrame) -> DataFrame:
    """Return each subscription's owner, defined as the minimum customer id in its spells."""
    return spells.groupBy(*SUBSCRIPTION_KEY).agg(_min_customer_id())


def build_timeline_with_counts(spells: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Build subscription timelines with a minimum customer id and distinct ``spell_count`` per row."""

    def aggregate_by_start(df: DataFrame) -> DataFrame:
        spell_count = F.count("*").alias("spell_count")
        return longest_per_start(
            df.distinct(), SUBSCRIPTION_KEY, _min_customer_id(), spell_count
        )

    dedup_columns = ("start", "end", "customer_id")
    window = Window.partitionBy(*SUBSCRIPTION_KEY).orderBy(*dedup_columns)
    previous_row = F.struct(
        *[F.lag(name).over(window).alias(name) for name in dedup_columns]
    )
    is_duplicate = F.struct(*dedup_columns) == previous_row
    return hot_keys.combine(
        spells.withColumn("spell_count", F.lit(1)), aggregate_by_start
    ).withColumns(
        {
            "spell_count": F.when(is_duplicate, 0).otherwise(F.col("spell_count")),
            "previous_end": F.max("end").over(preceding_frame(window)),
        }
    )


def build_timeline_with_owner(spells: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Build subscription timelines with ``customer_id`` set to the owner on every row."""

    def aggregate_by_start(df: DataFrame) -> DataFrame:
        return longest_per_start(df, SUBSCRIPTION_KEY, _min_customer_id())

    return hot_keys.combine(spells, aggregate_by_start).withColumns(
        {
            "previous_end": previous_end(SUBSCRIPTION_KEY),
            "customer_id": F.min("customer_id").over(
                full_partition_frame(interval_window(SUBSCRIPTION_KEY))
            ),
        }
    )


def merge_subscription_spells(timeline: DataFrame, tolerance: int) -> DataFrame:
    """Merge the output of :func:`build_timeline_with_counts` into periods.

    The result is itself a valid timeline with spell counts.
    """
    return (
        timeline.withColumn("period_index", period_index(SUBSCRIPTION_KEY, tolerance))
        .groupBy(*SUBSCRIPTION_KEY, "period_index")
        .agg(
            _min_customer_id(),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.max(F.when(is_period_start(tolerance), F.col("previous_end"))).alias(
                "previous_end"
            ),
            F.sum("spell_count").alias("spell_count"),
        )
    )


def to_subscription_periods(periods: DataFrame) -> DataFrame:
    """Map merged subscription intervals to the ``subscription_periods`` columns."""
    renamed_df = periods.withColumnsRenamed(
        {"start": "active_period_start", "end": "active_period_end"}
    )
    return renamed_df.withColumn("is_first_active_period", F.col("period_index") == 1)


def _min_customer_id() -> Column:
    return F.min("customer_id").alias("customer_id")
