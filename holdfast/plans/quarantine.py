"""Quarantine source rows that fail the declared checks, and build from the valid rows."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.models.staging import has_valid_date_range
from holdfast.operators.joins import LookupTable, sort_merge_join, salted_join
from holdfast.operators.totals import sum_by_group, union_all
from holdfast.params import DEFAULT_PARAMS, Params
from holdfast.plans.build import QualityGate, build_warehouse
from holdfast.session import materialise, run_concurrently
from holdfast.sources.extract import SOURCES, Extract
from holdfast.sources.store import TableStore
from holdfast.warehouse import Warehouse

QUARANTINE_TABLE = "quarantine"
INVALID, ORPHAN, DUPLICATE = REASONS = ("invalid", "orphan", "duplicate")


def add_quarantine_reason(extract: Extract, table_name: str) -> DataFrame:
    """Return a source table with each row's first matching quarantine ``reason``, or null if valid.

    Customers without a country and malformed spells are *invalid*. Rows without a valid customer
    are *orphans*. All but one of a customer's acquisition rows are *duplicates*: the retained row
    has a null group if there is one, otherwise the smallest group, consistent with staging.
    """
    df = extract.table(table_name)
    has_country = F.col("customer_country").isNotNull()
    if table_name == "customers":
        return df.withColumn("reason", F.when(~has_country, INVALID))

    valid_customers_df = extract.customers.filter(has_country).select(
        "customer_id", F.lit(True).alias("is_kept")
    )
    if table_name == "activity":
        # The orphan lookup is usually small, in which case the activity table isn't shuffled.
        unmatched_df = sort_merge_join(
            df.select("customer_id").distinct(),
            valid_customers_df,
            "customer_id",
            "left_anti",
        )
        orphan_lookup = LookupTable(
            unmatched_df.withColumn("is_orphan", F.lit(True)), "customer_id"
        )
        is_orphan = F.col("is_orphan") | F.col("customer_id").isNull()
        reason = F.when(~has_valid_date_range().eqNullSafe(True), INVALID).when(
            is_orphan, ORPHAN
        )
        joined_df = orphan_lookup.join(df, "left")
        return joined_df.select(*df.columns, reason.alias("reason"))

    # Row IDs distinguish exact duplicates. Materialise them so they are stable across task retries.
    indexed_df = materialise(df.withColumn("number", F.monotonically_increasing_id()))
    first_row_id = F.min(F.struct("taxonomy_business_category_group", "number"))[
        "number"
    ]
    first_row_ids_df = indexed_df.groupBy("customer_id").agg(
        first_row_id.alias("first")
    )
    customers_df = sort_merge_join(first_row_ids_df, valid_customers_df, "customer_id")
    is_orphan = F.col("is_kept").isNull()
    reason = F.when(is_orphan, ORPHAN).when(
        F.col("number") != F.col("first"), DUPLICATE
    )
    joined_df = salted_join(indexed_df, customers_df, "customer_id", "left")
    return joined_df.select(*df.columns, reason.alias("reason"))


def quarantine_sources(extract: Extract, store: TableStore) -> str:
    """Split an extract into the ``quarantine`` table and a clean extract, whose path is returned.

    The quarantine table has ``source`` and ``reason`` plus the columns of all three sources.
    """
    clean_path = f"{store.root}/clean_extract/{uuid.uuid4().hex[:12]}"

    def split_source(table_name: str) -> DataFrame:
        flagged_df = add_quarantine_reason(extract, table_name)
        # Only this source needs shuffles that cost more to recompute than to materialise.
        if table_name == "acq_orders":
            flagged_df = materialise(flagged_df)
        valid_df = flagged_df.filter(F.col("reason").isNull()).drop("reason")
        valid_df.write.parquet(f"{clean_path}/{table_name}.parquet")
        return flagged_df.dropna(subset="reason").select(
            F.lit(table_name).alias("source"), "*"
        )

    rejected_df = union_all(run_concurrently(store.spark, split_source, SOURCES))
    store.replace(
        QUARANTINE_TABLE,
        rejected_df,
        {"extract": extract.fingerprint(), "clean_extract": clean_path},
    )
    return clean_path


def get_clean_extract_path(spark: SparkSession, target: str) -> str:
    """Return the path of the target's latest clean extract, which any job can use as its source."""
    return (
        TableStore(spark, target).required(QUARANTINE_TABLE).properties["clean_extract"]
    )


def build_quarantined(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Quarantine bad source rows, then build from the valid rows with the strict quality gate.

    Returns each node's valid or built row count, quarantined row counts by reason and number of
    failed checks. A failed run is also logged as an error.
    """
    store = TableStore(spark, target)
    clean_path = quarantine_sources(Extract.read(spark, source), store)
    report = build_warehouse(
        Warehouse(spark, clean_path, params, store.root), gate=QualityGate.STRICT
    )

    def count_with_reason(reason: str) -> Column:
        return F.count_if(F.col("reason") == reason).alias(f"{reason}_rows")

    nodes_df = report.to_frame(spark)
    by_source = store.read(QUARANTINE_TABLE).groupBy(F.col("source").alias("node"))
    counts_df = sum_by_group(
        [by_source.agg(*map(count_with_reason, REASONS)), nodes_df.select("node")],
        ["node"],
    )
    output_cols = [
        "node",
        "row_count",
        *counts_df.drop("node").columns,
        "failed_checks",
    ]
    return nodes_df.join(counts_df, "node").select(*output_cols)
