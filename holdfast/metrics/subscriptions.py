"""Subscription-level reports: counts per customer, coverage and lapses.

Segments filter subscriptions by owner. Unfiltered reports also include unregistered owners.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.dates import days_inclusive, month_start
from holdfast.functions.measures import total
from holdfast.models.periods import CUSTOMER_KEY, SUBSCRIPTION_KEY
from holdfast.operators.intervals import (
    truncate_intervals,
    first_period_end,
    is_period_start,
    build_timeline,
)
from holdfast.operators.sweep import (
    Span,
    calendar_days,
    count_open_by_step,
    count_open_by_interval,
)
from holdfast.operators.totals import (
    sum_by_group,
    exact_median,
    ranked_histogram,
    union_all,
)
from holdfast.params import ALL_CUSTOMERS, Segment
from holdfast.warehouse import Source, Warehouse


def subscriptions_per_customer(
    spark: SparkSession, source: Source, segment: Segment = ALL_CUSTOMERS
) -> DataFrame:
    """Return the mean, exact median and maximum all-time subscription count per owner."""
    owners = Warehouse.of(spark, source).subscription_owners(segment)
    counts_by_owner = owners.groupBy("customer_id").agg(F.count("*").alias("held"))
    customers = total("frequency")
    subscriptions = total(F.col("frequency") * F.col("held"))
    return ranked_histogram(counts_by_owner, (), "held").agg(
        customers.alias("customers"),
        subscriptions.alias("subscriptions"),
        F.try_divide(subscriptions, customers).alias("mean_subscriptions"),
        exact_median("held").alias("median_subscriptions"),
        F.max("held").alias("max_subscriptions"),
    )


def subscription_coverage(
    spark: SparkSession, source: Source, segment: Segment = ALL_CUSTOMERS
) -> DataFrame:
    """Bin subscriptions into 10% bands by active share of lifespan; band 10 means no lapses."""
    return (
        Warehouse.of(spark, source)
        .subscription_lapses(segment)
        .groupBy(F.expr("10 * active_days div lifespan_days").alias("band"))
        .agg(
            F.count("*").alias("subscriptions"),
            F.sum("active_days").alias("active_days"),
            F.sum("lifespan_days").alias("lifespan_days"),
            F.avg(F.col("active_days") / F.col("lifespan_days")).alias(
                "mean_live_share"
            ),
        )
    )


def lapse_stats(
    spark: SparkSession, source: Source, segment: Segment = ALL_CUSTOMERS
) -> DataFrame:
    """Return lapse counts and durations, reporting back-to-back renewals separately."""
    has_lapsed = F.col("gap_days") > 0
    subscriptions = Warehouse.of(spark, source).subscription_lapses(segment)
    return subscriptions.agg(
        F.count("*").alias("subscriptions"),
        F.count_if(has_lapsed).alias("lapsed"),
        F.try_divide(F.count_if(has_lapsed), F.count("*")).alias("lapsed_share"),
        F.try_divide(F.sum("gap_days"), F.count_if(has_lapsed)).alias("mean_gap_days"),
        F.coalesce(F.max("longest_gap_days"), F.lit(0)).alias("longest_gap_days"),
        F.count_if(~has_lapsed & (F.col("active_period_count") > 1)).alias(
            "back_to_back_only"
        ),
    )


def span_overcount_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Count, per day, subscriptions that are between their first and last dates but lapsed."""
    warehouse = Warehouse.of(spark, source)
    params = warehouse.params
    span_start = F.coalesce(F.col("previous_end") + 1, F.col("start"))
    spans = {
        "span_subscriptions": Span(span_start, F.col("end")),
        "live_subscriptions": Span.newly_covered(tolerance=params.gap_tolerance_days),
    }
    start_date = params.daily_start_date
    end_date = params.snapshot_date
    counts = count_open_by_step(
        warehouse.subscription_timelines, (), spans, first=start_date, last=end_date
    )
    daily_dfs = [
        counts.withColumnRenamed("step", "day"),
        calendar_days(spark, start_date, end_date),
    ]
    lapsed_count = F.col("span_subscriptions") - F.col("live_subscriptions")
    return sum_by_group(daily_dfs, ["day"]).withColumn(
        "lapsed_subscriptions", lapsed_count
    )


def subscription_count_mix(
    spark: SparkSession, source: Source, segment: Segment = ALL_CUSTOMERS
) -> DataFrame:
    """Return monthly active customers by subscription count, with their next-month churn."""
    warehouse = Warehouse.of(spark, source)
    last_month = warehouse.params.last_complete_month
    intervals = warehouse.labelled(warehouse.holding_levels(last_month), segment)
    has_subscriptions = F.col("subscriptions") > 0
    # An interval with no subscriptions marks churn, attributed to the previous interval's count.
    subscription_count = F.when(has_subscriptions, F.col("subscriptions")).otherwise(
        F.col("subscriptions_before")
    )
    spans = {
        "customers": Span.whole().only_if(has_subscriptions),
        "churned_next": Span.at(F.col("start") - 1).only_if(~has_subscriptions),
    }
    with_count = intervals.withColumn("subscription_count", subscription_count).filter(
        subscription_count > 0
    )
    monthly = count_open_by_step(
        with_count, ["subscription_count"], spans, last=last_month - 1
    )
    total_active = F.sum("customers").over(Window.partitionBy("step"))
    return monthly.filter(F.col("customers") > 0).select(
        month_start("step").alias("month"),
        "subscription_count",
        "customers",
        (F.col("customers") / total_active).alias("share"),
        "churned_next",
        (F.col("churned_next") / F.col("customers")).alias("churn_rate"),
    )


def peak_concurrent_subscriptions(spark: SparkSession, source: Source) -> DataFrame:
    """Return peak concurrent subscriptions, active days and multi-subscription days per customer."""
    warehouse = Warehouse.of(spark, source)
    snapshot_date = warehouse.params.snapshot_date
    spells = truncate_intervals(warehouse.spells, snapshot_date)
    timelines = build_timeline(
        spells, SUBSCRIPTION_KEY + CUSTOMER_KEY, warehouse.hot_subscriptions
    )
    intervals = count_open_by_interval(
        timelines, CUSTOMER_KEY, {"held": Span.newly_covered()}, last=snapshot_date
    )
    concurrent_count = F.col("held")
    days = days_inclusive("start", "end")
    return (
        intervals.filter(concurrent_count > 0)
        .withColumn(
            "peak", F.max(concurrent_count).over(Window.partitionBy(*CUSTOMER_KEY))
        )
        .groupBy("customer_id")
        .agg(
            F.max(concurrent_count).alias("peak_subscriptions"),
            F.min(F.when(concurrent_count == F.col("peak"), F.col("start"))).alias(
                "peak_date"
            ),
            F.sum(days).alias("active_days"),
            total(F.when(concurrent_count > 1, days)).alias("multi_days"),
        )
    )


def gap_tolerance_sweep(
    spark: SparkSession, source: Source, tolerances: Sequence[int] = (0, 1, 7, 30)
) -> DataFrame:
    """Compare customer and subscription period statistics across gap tolerances."""
    warehouse = Warehouse.of(spark, source)
    timelines = {
        "customer": build_timeline(
            warehouse.spells, CUSTOMER_KEY, warehouse.hot_customers
        ),
        "subscription": warehouse.subscription_timelines,
    }
    return union_all(
        _sweep_tolerances(grain, df, tolerances) for grain, df in timelines.items()
    )


def _sweep_tolerances(
    grain: str, timelines: DataFrame, tolerances: Sequence[int]
) -> DataFrame:
    """Return one row of period statistics per tolerance.

    Timelines are independent of the tolerance, so all tolerances share a single sort.
    """
    entity_aggs, tolerance_aggs = [], []
    for tolerance in dict.fromkeys(tolerances):
        periods_col = f"periods_{tolerance}"
        first_days_col = f"first_days_{tolerance}"
        entity_aggs += [
            F.count_if(is_period_start(tolerance)).alias(periods_col),
            days_inclusive(F.min("start"), first_period_end(tolerance)).alias(
                first_days_col
            ),
        ]
        tolerance_aggs.append(
            F.struct(
                F.lit(grain).alias("grain"),
                F.lit(tolerance).cast("long").alias("tolerance_days"),
                F.count("*").alias("entities"),
                total(periods_col).alias("periods"),
                F.count_if(F.col(periods_col) > 1).alias("split_entities"),
                total(first_days_col).alias("first_period_days"),
            )
        )
    entity_stats = timelines.groupBy(f"{grain}_id").agg(*entity_aggs)
    return entity_stats.agg(F.array(*tolerance_aggs).alias("rows")).select(
        F.inline("rows")
    )
