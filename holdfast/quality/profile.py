"""Data profiling reports for reviewing a raw extract before modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.measures import total
from holdfast.models.staging import (
    has_null_date,
    has_reversed_dates,
    has_valid_date_range,
)
from holdfast.operators.joins import LookupTable, sort_merge_join, salted_join
from holdfast.operators.skew import HotKeys
from holdfast.operators.totals import union_all
from holdfast.warehouse import Source, Warehouse


def source_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise counts, never-active and unattributed customers, malformed spells and date range.

    The result has a single row.
    """
    warehouse = Warehouse.of(spark, source)
    activity = warehouse.extract.activity
    profiles = union_all([_profile_customers(warehouse), _profile_activity(activity)])
    return profiles.agg(*[F.max(name).alias(name) for name in profiles.columns])


def profile_by_dimension(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows and customers per raw country and acquisition group, without cleaning labels."""
    extract = Warehouse.of(spark, source).extract
    row_count = F.count("*").alias("row_count")
    countries = extract.customers.groupBy(F.col("customer_country").alias("value")).agg(
        row_count, F.count("customer_id").alias("customers")
    )
    acq_groups = extract.acq_orders.groupBy(
        F.col("taxonomy_business_category_group").alias("value")
    ).agg(row_count, F.count_distinct("customer_id").alias("customers"))
    value_counts = union_all(
        counts.select(F.lit(dimension).alias("dimension"), "*")
        for dimension, counts in {"country": countries, "acq_group": acq_groups}.items()
    )
    total_rows = F.sum("row_count").over(Window.partitionBy("dimension"))
    return value_counts.withColumn("row_share", F.col("row_count") / total_rows)


def label_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Find raw labels that differ from a more common one only in case, padding or Unicode form.

    The marts compare labels as stored, so every report counts a variant's ``customers``
    separately from those of its ``usual_value``.
    """
    labels = profile_by_dimension(spark, source).dropna(subset="value")
    label_window = Window.partitionBy(
        "dimension", F.collate(F.lower(F.trim("value")), "UNICODE")
    )
    most_common = F.first("value").over(
        label_window.orderBy(F.desc("customers"), "value")
    )
    variants = labels.select(
        "dimension", "value", most_common.alias("usual_value"), "customers"
    )
    return variants.filter(F.col("value") != F.col("usual_value"))


def dropped_spells(spark: SparkSession, source: Source) -> DataFrame:
    """List distinct malformed rows dropped in staging and flag subscriptions with no valid rows."""
    warehouse = Warehouse.of(spark, source)
    activity = warehouse.extract.activity
    malformed = activity.filter(has_null_date() | has_reversed_dates())
    reason = (
        F.when(F.col("from_date").isNull(), "null_from_date")
        .when(F.col("to_date").isNull(), "null_to_date")
        .otherwise("reversed")
    )
    dropped = malformed.groupBy(*activity.columns).agg(F.count("*").alias("copies"))
    affected_ids = LookupTable.of_keys(malformed, "subscription_id")
    valid_counts = (
        affected_ids.matching(warehouse.spells).groupBy("subscription_id").count()
    )
    hot_keys = HotKeys.probe(malformed, "subscription_id")
    return salted_join(
        dropped, valid_counts, "subscription_id", "left", hot_keys
    ).select(
        *activity.columns,
        reason.alias("reason"),
        "copies",
        F.col("count").isNull().alias("subscription_lost"),
    )


def _profile_customers(warehouse: Warehouse) -> DataFrame:
    order_counts = warehouse.extract.acq_orders.groupBy("customer_id").count()
    customers = sort_merge_join(
        warehouse.customer_dates(), order_counts, "customer_id", "left"
    )
    is_active = F.col("is_ever_active")
    return customers.agg(
        F.count("*").alias("registered"),
        F.count_if(is_active).alias("ever_active"),
        F.count_if(~is_active).alias("never_active"),
        F.count_if(is_active & F.col("count").isNull()).alias(
            "ever_active_without_acq"
        ),
    )


def _profile_activity(activity: DataFrame) -> DataFrame:
    copies = F.col("copies")
    distinct_rows = activity.groupBy(*activity.columns).agg(
        F.count("*").alias("copies")
    )
    subscription_stats = distinct_rows.groupBy("subscription_id").agg(
        F.sum(copies).alias("activity_rows"),
        F.sum(copies - 1).alias("repeated_rows"),
        F.sum(F.when(has_null_date(), copies)).alias("null_date_rows"),
        F.sum(F.when(has_reversed_dates(), copies)).alias("reversed_rows"),
        F.min(F.when(has_valid_date_range(), F.col("from_date"))).alias("first_date"),
        F.max(F.when(has_valid_date_range(), F.col("to_date"))).alias("last_date"),
    )
    count_columns = (
        "activity_rows",
        "repeated_rows",
        "null_date_rows",
        "reversed_rows",
    )
    return subscription_stats.agg(
        *[total(name).alias(name) for name in count_columns],
        F.count("*").alias("subscriptions"),
        F.coalesce(F.max("activity_rows"), F.lit(0)).alias("max_rows_per_subscription"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
