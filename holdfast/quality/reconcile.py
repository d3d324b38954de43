"""Reconcile the periods, the fact table and the cohort mart against the raw spells."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.dates import first_day_of, last_day_of, month_of, month_start
from holdfast.models.periods import CUSTOMER_KEY, to_month_intervals
from holdfast.operators.coverage import get_covered_intervals
from holdfast.operators.intervals import overlaps
from holdfast.operators.joins import sort_merge_join
from holdfast.operators.overlaps import count_overlaps
from holdfast.operators.sweep import Span, count_open_by_step
from holdfast.operators.totals import sum_by_group
from holdfast.params import DIMENSION_COLUMNS
from holdfast.quality.rules import TOTAL_BELOW_SURVIVAL
from holdfast.warehouse import Source, Warehouse


def reconcile_periods(
    spark: SparkSession, source: Source, probe_month: date = date(2023, 7, 1)
) -> DataFrame:
    """Return one row of metrics that validate the merge of spells into periods.

    ``approx_mau_flag`` counts the periods that overlap the probe month, so it must be at least
    ``raw_mau``, the number of customers with a spell in that month. ``violations`` counts cohort
    cells where total retention is below never-churned retention and must be 0.
    """
    warehouse = Warehouse.of(spark, source)
    month = month_of(probe_month)
    in_month = overlaps(first_day_of(month), last_day_of(month))
    period_counts = warehouse.periods.agg(
        F.count("*").alias("n_periods"),
        F.count_if(F.col("period_index") == 1).alias("n_customers"),
        F.count_if(in_month).alias("approx_mau_flag"),
    )
    raw_mau = warehouse.spells.filter(in_month).agg(
        F.count_distinct("customer_id").alias("raw_mau")
    )
    retention = warehouse.table("cohort_retention")
    violations = retention.agg(
        F.count_if(F.expr(TOTAL_BELOW_SURVIVAL)).alias("violations")
    )
    return sum_by_group([period_counts, raw_mau, violations])


def reconcile_mau(spark: SparkSession, source: Source) -> DataFrame:
    """Compare monthly active customer counts from the raw spells, periods and fact table.

    The fact table contains only registered customers, so its count is lower by
    ``unregistered_mau``.
    """
    warehouse = Warehouse.of(spark, source)
    end = warehouse.params.snapshot_month
    registered = warehouse.extract.customers.select(
        "customer_id", F.lit(True).alias("listed")
    )
    raw_intervals = get_covered_intervals(
        to_month_intervals(warehouse.spells), CUSTOMER_KEY, end
    )
    raw_mau = count_open_by_step(
        sort_merge_join(raw_intervals, registered, "customer_id", "left"),
        (),
        {
            "raw_mau": Span.whole(),
            "unregistered_mau": Span.whole().only_if(F.col("listed").isNull()),
        },
        last=end,
    )
    period_mau = count_open_by_step(
        to_month_intervals(warehouse.periods),
        (),
        {"period_mau": Span.newly_covered()},
        last=end,
    )
    mau_dfs = [
        df.withColumn("month", month_start("step")).drop("step")
        for df in (raw_mau, period_mau)
    ]
    fact_mau = (
        warehouse.table("fct_customer_month")
        .filter("has_active_subscription")
        .groupBy(F.col("calendar_month").alias("month"))
        .agg(F.count("*").alias("fact_mau"))
    )
    is_reconciled = F.expr(
        "raw_mau = period_mau AND period_mau = fact_mau + unregistered_mau"
    )
    return (
        sum_by_group([*mau_dfs, fact_mau], ["month"])
        .select("month", "raw_mau", "period_mau", "fact_mau", "unregistered_mau")
        .withColumn("is_reconciled", is_reconciled)
    )


def check_overlap_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Count overlapping spell pairs and period pairs per customer. Periods must not overlap."""
    warehouse = Warehouse.of(spark, source)
    spell_overlaps = count_overlaps(warehouse.spells.distinct(), "customer_id")
    period_overlaps = count_overlaps(warehouse.periods, "customer_id")
    return sort_merge_join(
        spell_overlaps.toDF("customer_id", "spells", "overlapping_spell_pairs"),
        period_overlaps.toDF("customer_id", "periods", "overlapping_period_pairs"),
        "customer_id",
    )


def check_retention_laws(spark: SparkSession, source: Source) -> DataFrame:
    """Count retention invariant violations and win-back months per cohort.

    ``below_survival`` and ``survival_rises`` must be 0. Total retention may increase.
    """
    tenure_window = Window.partitionBy("cohort_month", *DIMENSION_COLUMNS).orderBy(
        "tenure"
    )

    def has_increased(column: str) -> Column:
        return F.col(column) > F.lag(column).over(tenure_window)

    cell_metrics = {
        "survival_rose": has_increased("retained_never_churned"),
        "total_rose": has_increased("retained_total"),
        "won_back": F.col("retained_total") - F.col("retained_never_churned"),
    }
    return (
        Warehouse.of(spark, source)
        .table("cohort_retention")
        .withColumns(cell_metrics)
        .groupBy("cohort_month")
        .agg(
            F.count("*").alias("cells"),
            F.count_if(F.expr(TOTAL_BELOW_SURVIVAL)).alias("below_survival"),
            F.count_if("survival_rose").alias("survival_rises"),
            F.count_if("total_rose").alias("total_rises"),
            F.sum("won_back").alias("winback_months"),
        )
    )
