"""Customer retention metrics by cohort and tenure.

A cohort is the month of a customer's earliest spell; tenure is the calendar months since then.
*Never-churned* retention counts customers still in their first period in a given month; *total*
retention counts all customers active in that month. Pooled rates are ratios of summed counts, so
each cohort is weighted by its size and contributes only to the tenures it has reached.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.dates import days_inclusive, month_start
from holdfast.metrics.counts import cohort_counts
from holdfast.models.periods import to_month_intervals
from holdfast.models.rollups import with_retention_rates
from holdfast.operators.sweep import Span, count_open_by_step
from holdfast.params import ALL_CUSTOMERS, Segment
from holdfast.warehouse import Source, Warehouse


def pool_retention(
    counts: DataFrame, group_cols: Sequence[str] = (), max_tenure: int | None = None
) -> DataFrame:
    """Aggregate cohort counts into ``cohort_size``, ``never_churned`` and ``total`` by tenure."""
    if max_tenure is not None:
        counts = counts.filter(F.col("tenure") <= max_tenure)
    cohort_size = F.sum("cohort_size")
    return counts.groupBy(*group_cols, "tenure").agg(
        cohort_size.alias("cohort_size"),
        F.try_divide(F.sum("retained_never_churned"), cohort_size).alias(
            "never_churned"
        ),
        F.try_divide(F.sum("retained_total"), cohort_size).alias("total"),
    )


def retention_curve(
    spark: SparkSession,
    source: Source,
    segment: Segment = ALL_CUSTOMERS,
    max_tenure: int = 12,
) -> DataFrame:
    """Return a single retention curve pooled across all cohorts."""
    counts = cohort_counts(Warehouse.of(spark, source), (), segment)
    return pool_retention(counts, (), max_tenure).orderBy("tenure")


def retention_curve_by_group(
    spark: SparkSession,
    source: Source,
    segment: Segment = ALL_CUSTOMERS,
    max_tenure: int = 12,
) -> DataFrame:
    """Return a pooled retention curve for each acquisition group."""
    counts = cohort_counts(Warehouse.of(spark, source), ["acq_taxonomy"], segment)
    return pool_retention(counts, ["acq_taxonomy"], max_tenure).orderBy(
        "acq_taxonomy", "tenure"
    )


def retention_curve_by_country(
    spark: SparkSession,
    source: Source,
    segment: Segment = ALL_CUSTOMERS,
    max_tenure: int = 12,
) -> DataFrame:
    """Return a pooled retention curve for each country."""
    counts = cohort_counts(Warehouse.of(spark, source), ["country"], segment)
    return pool_retention(counts, ["country"], max_tenure).orderBy("country", "tenure")


def cohort_matrix(
    spark: SparkSession,
    source: Source,
    segment: Segment = ALL_CUSTOMERS,
    max_tenure: int = 24,
) -> DataFrame:
    """Return both retention rates, with one row per cohort and tenure."""
    counts = cohort_counts(Warehouse.of(spark, source), (), segment)
    return pool_retention(counts, ["cohort_month"], max_tenure)


def cohort_heatmap(
    spark: SparkSession,
    source: Source,
    segment: Segment = ALL_CUSTOMERS,
    max_tenure: int = 12,
    first_cohort: date = date(2022, 1, 1),
) -> DataFrame:
    """Pivot each cohort's rates into tenure columns m0, m1, ...; unreached tenures are null."""
    tenure_cols = [
        F.max(F.when(F.col("tenure") == tenure, F.col("share"))).alias(f"m{tenure}")
        for tenure in range(max_tenure + 1)
    ]
    return (
        cohort_matrix(spark, source, segment, max_tenure)
        .filter(F.col("cohort_month") >= first_cohort)
        .unpivot(
            ["cohort_month", "tenure"], ["never_churned", "total"], "metric", "share"
        )
        .groupBy("metric", "cohort_month")
        .agg(*tenure_cols)
        .orderBy("metric", "cohort_month")
    )


def quarter_cohort_curves(
    spark: SparkSession, source: Source, segment: Segment = ALL_CUSTOMERS
) -> DataFrame:
    """Return retention curves by acquisition group and quarterly cohort, with no tenure limit."""
    counts = cohort_counts(Warehouse.of(spark, source), ["acq_taxonomy"], segment)
    quarterly = counts.withColumn("cohort_quarter", F.trunc("cohort_month", "quarter"))
    return pool_retention(quarterly, ["acq_taxonomy", "cohort_quarter"])


def best_group_at_month_12(
    spark: SparkSession, source: Source, segment: Segment = ALL_CUSTOMERS
) -> DataFrame:
    """Rank acquisition groups by never-churned retention at month 12; ties share a rank."""
    counts = cohort_counts(Warehouse.of(spark, source), ["acq_taxonomy"], segment)
    groups = pool_retention(
        counts.filter(F.col("tenure") == 12), ["acq_taxonomy"]
    ).drop("tenure")
    # An unpartitioned window is safe here: there is only one row per acquisition group.
    rank = F.rank().over(Window.orderBy(F.desc("never_churned")))
    return groups.withColumn("retention_rank", rank.cast("long"))


def cohort_curve_slice(
    spark: SparkSession,
    source: Source,
    cohort_month: date = date(2023, 1, 1),
    country: str = "North Kestria",
) -> DataFrame:
    """Return retention for one cohort and country, by tenure and acquisition group."""
    counts = cohort_counts(
        Warehouse.of(spark, source), ["acq_taxonomy"], Segment(country)
    )
    return (
        with_retention_rates(
            counts.filter(F.col("cohort_month") == cohort_month.replace(day=1))
        )
        .select(
            "acq_taxonomy",
            "tenure",
            "cohort_size",
            "never_churned_retention",
            "total_retention",
        )
        .orderBy("tenure", "acq_taxonomy")
    )


def median_lifetime(
    spark: SparkSession, source: Source, segment: Segment = ALL_CUSTOMERS
) -> DataFrame:
    """Return the first tenure with survival below 50% per cohort and group; null if not reached."""
    counts = cohort_counts(Warehouse.of(spark, source), ["acq_taxonomy"], segment)
    below_half = 2 * F.col("retained_never_churned") < F.col("cohort_size")
    return counts.groupBy("cohort_month", "acq_taxonomy").agg(
        F.max("cohort_size").alias("cohort_size"),
        F.min(F.when(below_half, F.col("tenure"))).alias("median_lifetime"),
    )


def survival_from_periods(
    spark: SparkSession, source: Source, max_tenure: int = 60
) -> DataFrame:
    """Compute never-churned retention using only each customer's first period.

    Unlike the cohort mart, this includes unregistered customers and spell coverage that extends
    past the snapshot date.
    """
    first_periods = to_month_intervals(Warehouse.of(spark, source).periods).filter(
        "period_index = 1"
    )
    spans = {
        "cohort_size": Span.since(F.lit(0)),
        "retained_never_churned": Span(F.lit(0), F.col("end") - F.col("start")),
    }
    return count_open_by_step(
        first_periods, ["first_start"], spans, last=max_tenure
    ).select(
        month_start("first_start").alias("cohort_month"),
        F.col("step").cast("long").alias("tenure"),
        *spans,
        F.try_divide("retained_never_churned", "cohort_size").alias(
            "never_churned_retention"
        ),
    )


def first_churn_survival(
    spark: SparkSession, source: Source, segment: Segment = ALL_CUSTOMERS
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of days to first churn per acquisition group.

    Observation ends on the first day of the snapshot's active window, because later days are
    undercounted. Customers whose first period lasts until then are right-censored.
    """
    warehouse = Warehouse.of(spark, source)
    censor_date = F.lit(warehouse.params.window_start)
    duration = days_inclusive(
        "first_activation_date", F.least("first_period_end", censor_date)
    )
    durations = (
        segment.select(warehouse.table("dim_customer"))
        .filter(F.col("first_activation_date") <= censor_date)
        .groupBy("acq_taxonomy", duration.alias("duration_days"))
        .agg(
            F.count("*").alias("customers"),
            F.count_if(F.col("first_period_end") < censor_date).alias("churned"),
        )
    )
    window = Window.partitionBy("acq_taxonomy")
    at_risk = F.sum("customers").over(window.orderBy(F.desc("duration_days")))
    step_survival = 1 - F.col("churned") / F.col("at_risk")
    return (
        durations.select(
            "acq_taxonomy", "duration_days", at_risk.alias("at_risk"), "churned"
        )
        .filter(F.col("churned") > 0)
        .withColumn(
            "survival", F.product(step_survival).over(window.orderBy("duration_days"))
        )
    )
