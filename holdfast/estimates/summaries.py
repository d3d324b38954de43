"""Fast metric estimates from sketches, histograms and samples."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.dates import days_between, days_inclusive, month_start
from holdfast.functions.measures import is_sampled
from holdfast.metrics.cohorts import retention_curve
from holdfast.models.periods import to_month_intervals
from holdfast.operators.intervals import truncate_intervals
from holdfast.operators.totals import ranked_histogram, value_at_rank
from holdfast.warehouse import Source, Warehouse

MONTHLY_SKETCHES = "monthly_activity_sketches"
GRAINS = ("month", "quarter", "year")
# 2**15 registers: at most 32 KB per sketch, with a standard error of about 0.6%.
SKETCH_PRECISION = 15


def approx_active_users(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct active ids by month, quarter and year from stored monthly sketches."""
    warehouse = Warehouse.of(spark, source)
    sketches = build_monthly_sketches(warehouse.spells, warehouse.params.snapshot_date)
    warehouse.store.replace(MONTHLY_SKETCHES, sketches)
    return estimate_active(warehouse.store.read(MONTHLY_SKETCHES))


def build_monthly_sketches(spells: DataFrame, last_day: date) -> DataFrame:
    """Build HyperLogLog sketches of the ``customers`` and ``subscriptions`` active in each month."""
    return (
        to_month_intervals(truncate_intervals(spells, last_day))
        .withColumn("month", F.explode(F.sequence("start", "end")))
        .groupBy("month")
        .agg(
            F.hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("customers"),
            F.hll_sketch_agg("subscription_id", SKETCH_PRECISION).alias(
                "subscriptions"
            ),
        )
        .withColumn("month", month_start("month"))
    )


def estimate_active(sketches: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Estimate distinct ids per calendar range by merging the monthly sketches."""
    ranges = [
        F.struct(
            F.lit(grain).alias("grain"), F.trunc("month", grain).alias("range_start")
        )
        for grain in grains
    ]
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(sketch_col)).alias(f"active_{sketch_col}")
        for sketch_col in ("customers", "subscriptions")
    ]
    sketches_by_range = sketches.select(
        F.inline(F.array(*ranges)), "customers", "subscriptions"
    )
    return sketches_by_range.groupBy("grain", "range_start").agg(*estimates)


def approx_period_quantiles(
    spark: SparkSession,
    source: Source,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute percentiles of period lengths and of the gaps between periods, by acquisition group.

    Lengths are whole days, so a histogram is as compact as a sketch and has no rank error.
    """
    warehouse = Warehouse.of(spark, source)
    lengths = (
        warehouse.labelled(warehouse.periods)
        .select(
            "acq_taxonomy",
            days_inclusive("start", "end").alias("period_days"),
            days_between("previous_end", "start").alias("gap_days"),
        )
        .unpivot("acq_taxonomy", ["period_days", "gap_days"], "measure", "days")
        .dropna(subset="days")
    )
    target_rank = F.col("observations") * F.col("percentile") / 100
    return (
        ranked_histogram(lengths, ["acq_taxonomy", "measure"], "days")
        .withColumn(
            "percentile", F.explode(F.lit(list(percentiles)).cast("array<bigint>"))
        )
        .groupBy("acq_taxonomy", "measure", "percentile", "observations")
        .agg(value_at_rank("days", target_rank).alias("days"))
    )


def sampled_retention_curve(
    spark: SparkSession, source: Source, share: float = 0.1, max_tenure: int = 12
) -> DataFrame:
    """Estimate the pooled retention curve from a deterministic sample of customers.

    Customers are sampled by a hash of their id at scan time, so only sampled rows are shuffled.
    """
    warehouse = Warehouse.of(spark, source)
    sample = warehouse.extract.narrowed(
        lambda df: df.filter(is_sampled(share, "customer_id"))
    )
    curve = retention_curve(spark, warehouse.changed(sample), max_tenure=max_tenure)
    return curve.withColumnRenamed("cohort_size", "sample_size")
