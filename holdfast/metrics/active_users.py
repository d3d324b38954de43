"""Exact active-customer counts by day and week, and as of the snapshot date.

Reports that include unregistered customers do so only when unfiltered. Filtering by country or
group restricts them to the registered customers in that segment.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions import dates
from holdfast.metrics.counts import daily_customers, daily_subscriptions
from holdfast.models.periods import CUSTOMER_KEY
from holdfast.operators.coverage import get_covered_intervals
from holdfast.operators.intervals import overlaps
from holdfast.operators.sweep import Span, count_open_by_step
from holdfast.operators.totals import sum_by_group
from holdfast.params import ALL_CUSTOMERS, Params, Segment
from holdfast.warehouse import Source, Warehouse

TRAILING_DAYS = (7, 30, 90)
# Maps daily mart column names to dashboard column names.
DAILY_NAMES = {"daily_active_customers": "dau", "active_customers_32d": "active_window"}


def active_users_daily_total(
    spark: SparkSession, source: Source, segment: Segment = ALL_CUSTOMERS
) -> DataFrame:
    """Return the daily mart's counts summed across countries and groups."""
    warehouse = Warehouse.of(spark, source)
    counts = [
        daily_customers(warehouse, (), segment),
        daily_subscriptions(warehouse, (), segment),
    ]
    return sum_by_group(counts, ["day"]).withColumnsRenamed(DAILY_NAMES).orderBy("day")


def dau_last_90(
    spark: SparkSession, source: Source, segment: Segment = ALL_CUSTOMERS
) -> DataFrame:
    """Return DAU and its share of the peak for the last 90 days, to show the drop at the end."""
    warehouse = Warehouse.of(spark, source)
    first_day = warehouse.params.snapshot_date - timedelta(days=89)
    daily_df = daily_customers(warehouse, (), segment, first_day)
    dau = F.col("daily_active_customers")
    # An unpartitioned window is safe here because the result has only 90 rows.
    share = F.try_divide(dau, F.max(dau).over(Window.partitionBy()))
    return daily_df.select(
        "day", dau.alias("dau"), share.alias("share_of_peak")
    ).orderBy("day")


def active_strict_asof(
    spark: SparkSession, source: Source, segment: Segment = ALL_CUSTOMERS
) -> DataFrame:
    """Return customers active on the snapshot date, including unregistered customers.

    The active window ends on that date, so they are also active in the window.
    """
    warehouse = Warehouse.of(spark, source).of_members(segment)
    as_of = warehouse.params.snapshot_date
    return (
        warehouse.spells.filter(overlaps(as_of, as_of)).select("customer_id").distinct()
    )


def active_window_asof(
    spark: SparkSession, source: Source, segment: Segment = ALL_CUSTOMERS
) -> DataFrame:
    """Return customers with activity in the active window, and their last active day.

    Includes unregistered customers.
    """
    warehouse = Warehouse.of(spark, source).of_members(segment)
    as_of = warehouse.params.snapshot_date
    return (
        warehouse.spells.filter(overlaps(warehouse.params.window_start, as_of))
        .groupBy("customer_id")
        .agg(F.least(F.max("end"), F.lit(as_of)).alias("last_active_day"))
    )


def active_reference_windows(
    spark: SparkSession, source: Source, segment: Segment = ALL_CUSTOMERS
) -> DataFrame:
    """Count active customers for the snapshot's day, week, month, trailing windows and all time."""
    warehouse = Warehouse.of(spark, source).of_members(segment)
    windows = _standard_windows(warehouse.params)
    activity_flags = warehouse.coverage.groupBy("customer_id").agg(
        *[F.bool_or(overlaps(*bounds)).alias(name) for name, bounds in windows.items()]
    )
    counts = activity_flags.agg(
        *[F.count_if(name).alias(name) for name in windows], F.count("*").alias("ever")
    )
    window_structs = [
        F.struct(
            F.lit(name).alias("window_name"),
            F.lit(start).cast("date").alias("window_start"),
            F.lit(end).cast("date").alias("window_end"),
            F.col(name).alias("active_customers"),
        )
        for name, (start, end) in {**windows, "ever": (None, None)}.items()
    ]
    return counts.select(F.inline(F.array(*window_structs)))


def weekly_active_users(
    spark: SparkSession, source: Source, segment: Segment = ALL_CUSTOMERS
) -> DataFrame:
    """Return WAU for each complete Monday-to-Sunday week, including unregistered customers."""
    warehouse = Warehouse.of(spark, source).of_members(segment)
    last_week = dates.week_of(warehouse.params.snapshot_date) - 1
    week_intervals = warehouse.coverage.withColumns(
        {name: dates.week_number(name) for name in ("start", "end")}
    )
    covered_intervals = get_covered_intervals(week_intervals, CUSTOMER_KEY, last_week)
    counts = count_open_by_step(
        covered_intervals, (), {"wau": Span.whole()}, last=last_week
    )
    return counts.select(dates.week_start(F.col("step")).alias("week_start"), "wau")


def rolling_active_daily(
    spark: SparkSession,
    source: Source,
    segment: Segment = ALL_CUSTOMERS,
    windows: Sequence[int] = TRAILING_DAYS,
) -> DataFrame:
    """Return DAU and trailing-window active counts per day, including unregistered customers."""
    warehouse = Warehouse.of(spark, source).of_members(segment)
    spans = {"dau": Span.newly_covered()}
    spans |= {f"active_{days}d": Span.newly_covered(days) for days in windows}
    counts = count_open_by_step(
        warehouse.periods, (), spans, last=warehouse.params.snapshot_date
    )
    return counts.withColumnRenamed("step", "day")


def stickiness_by_month(
    spark: SparkSession, source: Source, segment: Segment = ALL_CUSTOMERS
) -> DataFrame:
    """Return stickiness (mean DAU / MAU): the fraction of each month its customers were active."""
    warehouse = Warehouse.of(spark, source)
    last_day = dates.last_day_of(warehouse.params.last_complete_month)
    # A customer counts towards MAU through the end of a period's last month, so skip any month
    # that the previous period already covers.
    mau_start = F.greatest("start", F.last_day("previous_end") + 1)
    spans = {"live": Span.whole(), "in_month": Span(mau_start, F.last_day("end"))}
    daily_df = count_open_by_step(
        warehouse.labelled(warehouse.periods, segment), (), spans, last=last_day
    )
    monthly_df = daily_df.groupBy(F.trunc("step", "month").alias("month")).agg(
        F.max("in_month").alias("mau"),
        (F.sum("live") / F.dayofmonth(F.max("step"))).alias("mean_dau"),
    )
    return monthly_df.withColumn("stickiness", F.try_divide("mean_dau", "mau"))


def _standard_windows(params: Params) -> dict[str, tuple[date, date]]:
    as_of = params.snapshot_date
    month = params.snapshot_month
    monday = as_of - timedelta(days=as_of.weekday())
    trailing_days = sorted({*TRAILING_DAYS, params.active_window_days})
    return {
        "day": (as_of, as_of),
        "week": (monday, monday + timedelta(days=6)),
        "month": (dates.first_day_of(month), dates.last_day_of(month)),
        **{
            f"last_{days}": (as_of - timedelta(days=days - 1), as_of)
            for days in trailing_days
        },
    }
