"""Integrity audits for the keys that the models rely on. An empty result means no issues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.models.periods import subscription_owners
from holdfast.operators.components import connected_components
from holdfast.operators.joins import sort_merge_join, salted_join
from holdfast.operators.totals import union_all
from holdfast.warehouse import Source, Warehouse


def check_orphan_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows per unregistered customer id in the raw tables and among subscription owners."""
    warehouse = Warehouse.of(spark, source)
    child_tables = {
        "activity": warehouse.extract.activity,
        "acq_orders": warehouse.extract.acq_orders,
        "dim_subscription": subscription_owners(warehouse.spells),
    }
    key_counts = union_all(
        df.groupBy("customer_id").agg(
            F.lit(name).alias("child_table"), F.count("*").alias("row_count")
        )
        for name, df in child_tables.items()
    )
    # Avoid an anti-join: Spark may push it below the aggregates, where hot keys still cause skew.
    registered = warehouse.extract.customers.select(
        "customer_id", F.lit(True).alias("listed")
    )
    orphans = sort_merge_join(key_counts, registered, "customer_id", "left").filter(
        F.col("listed").isNull()
    )
    return orphans.select("child_table", "customer_id", "row_count")


def check_subscription_owner(spark: SparkSession, source: Source) -> DataFrame:
    """Find subscriptions shared by multiple customers and list their customer ids."""
    holders = Warehouse.of(spark, source).holders().filter("is_shared")
    return holders.groupBy("subscription_id").agg(
        F.count("*").alias("customer_count"),
        F.sort_array(F.collect_list("customer_id")).alias("customer_ids"),
        F.sum("row_count").alias("row_count"),
    )


def linked_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Find double-counted customers whose ids are transitively linked by shared subscriptions.

    ``account_id`` is the smallest customer id in the connected component.
    """
    holders = Warehouse.of(spark, source).holders().filter("is_shared")
    members = connected_components(holders.select("customer_id", "lowest_holder"))
    members = members.toDF("customer_id", "account_id")
    account_sizes = members.groupBy("account_id").agg(
        F.count("*").alias("account_size")
    )
    accounts = salted_join(members, account_sizes, "account_id")
    return accounts.select("customer_id", "account_id", "account_size")
