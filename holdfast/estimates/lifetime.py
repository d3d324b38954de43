"""Parametric survival curves that can be extrapolated beyond the observed tenures."""

from __future__ import annotations

import math

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.estimates import weibull
from holdfast.functions.dates import month_number
from holdfast.params import ALL_CUSTOMERS, Segment
from holdfast.warehouse import Source, Warehouse

# Pickle the solver by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(weibull)

# With fewer churn events or distinct churn tenures, shape and scale aren't reliably identifiable.
MIN_CHURNED = 100
MIN_CHURN_TENURES = 3


def lifetime_curve_fit(
    spark: SparkSession, source: Source, segment: Segment = ALL_CUSTOMERS
) -> DataFrame:
    """Fit S(t) = exp(-(t / scale) ** shape) to each acquisition group's months until first churn.

    Customers whose first period reaches the last complete month are right-censored. Spark
    aggregates each group to counts per tenure, then fits the groups in parallel.
    """
    warehouse = Warehouse.of(spark, source)
    last_month = F.lit(warehouse.params.last_complete_month)
    cohort = month_number("cohort_month")
    end_month = month_number("first_period_end")
    tenure_counts = (
        segment.select(warehouse.table("dim_customer"))
        .where(cohort < last_month)
        .groupBy(
            "acq_taxonomy", (F.least(end_month, last_month) - cohort).alias("tenure")
        )
        .agg(
            F.count("*").alias("customers"),
            F.count_if(end_month < last_month).alias("churned"),
        )
    )
    group_window = Window.partitionBy("acq_taxonomy")
    is_fittable = (F.sum("churned").over(group_window) >= MIN_CHURNED) & (
        F.count_if(F.col("churned") > 0).over(group_window) >= MIN_CHURN_TENURES
    )
    output_schema = "acq_taxonomy string, customers bigint, churned bigint, shape double, scale double"
    return (
        tenure_counts.withColumn("is_fittable", is_fittable)
        .where("is_fittable")
        .groupBy("acq_taxonomy")
        .applyInPandas(weibull.fit_group, output_schema)
        .withColumn(
            "median_months", F.col("scale") * F.pow(math.log(2), 1 / F.col("shape"))
        )
    )
