"""Incrementally update customer periods and monthly active customers from a stream of spells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.dates import month_start
from holdfast.models.periods import (
    CUSTOMER_KEY,
    extend_customer_periods,
    to_month_intervals,
)
from holdfast.models.specs import MODELS
from holdfast.models.staging import as_spells
from holdfast.operators.coverage import build_coverage_masks, masks_to_intervals
from holdfast.operators.joins import LookupTable, sort_merge_join
from holdfast.operators.totals import sum_by_group, union_all
from holdfast.params import DEFAULT_PARAMS, DIMENSION_COLUMNS, Params
from holdfast.sources.extract import Extract, stream_table
from holdfast.sources.store import TableStore
from holdfast.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    run_stream,
)
from holdfast.warehouse import Warehouse

LIVE_PERIODS_TABLE = "live_customer_periods"
MONTHLY_ACTIVE_TABLE = "live_monthly_active"
COUNTED_MONTHS_TABLE = "live_counted_months"


def stream_customer_periods(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pacing: TriggerConfig = AVAILABLE_NOW,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Maintain customer periods that match a batch merge of all spells, in any arrival order.

    Each micro-batch looks up and upserts periods only for the customers it contains.
    """
    store = TableStore(spark, target)
    tolerance = params.gap_tolerance_days

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(LIVE_PERIODS_TABLE):
            spells_df = as_spells(batch.rows)
            existing_df = batch.stored_for(
                LIVE_PERIODS_TABLE, "customer_id", like=spells_df
            )
            merged_df = extend_customer_periods(existing_df, spells_df, tolerance)
            updates_df = MODELS["customer_periods"].conform(merged_df)
            store.patch(LIVE_PERIODS_TABLE, updates_df, CUSTOMER_KEY, batch.stamp)

    stream_df = stream_table(spark, source, "activity", pacing.files_per_batch)
    return run_stream(
        stream_df, store, LIVE_PERIODS_TABLE, process_batch, pacing, tolerance=tolerance
    )


def stream_monthly_active(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pacing: TriggerConfig = AVAILABLE_NOW,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Maintain exact monthly active customers by country and group, through the snapshot month.

    A state table tracks the months already counted for each customer as bitmasks. Each batch adds
    only newly covered months, and joins dimensions only for the affected customers.
    """
    store = TableStore(spark, target)
    extract = Extract.read(spark, source)
    last_month = params.snapshot_month

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(COUNTED_MONTHS_TABLE):
            updated_masks_df = _get_updated_masks(batch, last_month)
            store.patch(
                COUNTED_MONTHS_TABLE,
                updated_masks_df,
                [*CUSTOMER_KEY, "block"],
                batch.stamp,
            )
        if batch.is_new_to(MONTHLY_ACTIVE_TABLE):
            is_current_batch = F.col("batch") == batch.stamp["batch"]
            updated_masks_df = store.read(
                COUNTED_MONTHS_TABLE, keep=lambda df: df.filter(is_current_batch)
            )
            new_months_df = updated_masks_df.select(
                *CUSTOMER_KEY, "block", "gained"
            ).toDF(*CUSTOMER_KEY, "month", "mask")
            counts_df = count_customer_months(new_months_df, extract)
            partial_dfs = [
                batch.stored(MONTHLY_ACTIVE_TABLE, like=counts_df),
                counts_df,
            ]
            store.replace(
                MONTHLY_ACTIVE_TABLE,
                sum_by_group(partial_dfs, ["month", *DIMENSION_COLUMNS]),
                batch.stamp,
            )

    stream_df = stream_table(spark, source, "activity", pacing.files_per_batch)
    return run_stream(
        stream_df,
        store,
        MONTHLY_ACTIVE_TABLE,
        process_batch,
        pacing,
        last_month=last_month,
    )


def count_customer_months(months_df: DataFrame, extract: Extract) -> DataFrame:
    """Compute ``mau`` by month, country and group from distinct (customer, month number) pairs.

    If a ``mask`` column is present, each row represents ``month`` + i for every set bit i.
    """
    masks_df = (
        months_df
        if "mask" in months_df.columns
        else months_df.withColumn("mask", F.lit(1))
    )
    filtered_extract = extract.narrowed(
        LookupTable.of_keys(months_df, "customer_id").matching
    )
    enriched_df = sort_merge_join(
        masks_df,
        Warehouse(months_df.sparkSession, filtered_extract).labels(),
        "customer_id",
    )
    grouped_intervals = masks_to_intervals(
        enriched_df.withColumnRenamed("month", "block")
    ).groupBy(*DIMENSION_COLUMNS, "start", "end")
    exploded_df = grouped_intervals.count().withColumn(
        "month", F.explode(F.sequence("start", "end"))
    )
    grouped_months = exploded_df.groupBy(
        month_start("month").alias("month"), *DIMENSION_COLUMNS
    )
    return grouped_months.agg(F.sum("count").alias("mau"))


def _get_updated_masks(batch: MicroBatch, last_month: int) -> DataFrame:
    """Return the masks this batch changes, with newly set bits in ``gained`` for use on replay."""
    batch_masks_df = build_coverage_masks(
        to_month_intervals(as_spells(batch.rows)), CUSTOMER_KEY, last_month
    )
    existing_df = batch.stored_for(
        COUNTED_MONTHS_TABLE, "customer_id", like=batch_masks_df
    ).select(*batch_masks_df.columns)
    merged_mask = F.bit_or("mask")
    existing_mask = F.coalesce(F.bit_or("known"), F.lit(0))
    return (
        union_all([batch_masks_df, existing_df.withColumn("known", F.col("mask"))])
        .groupBy(*CUSTOMER_KEY, "block")
        .agg(
            merged_mask.alias("mask"),
            merged_mask.bitwiseXOR(existing_mask).alias("gained"),
        )
        .filter(F.col("gained") != 0)
        .withColumn("batch", F.lit(batch.stamp["batch"]).cast("long"))
    )
