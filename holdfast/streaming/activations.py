"""Track new customers from registration to activation (their first spell)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.models.periods import CUSTOMER_KEY
from holdfast.models.staging import stage_activity
from holdfast.operators.joins import LookupTable, sort_merge_join
from holdfast.operators.totals import union_all
from holdfast.sources.extract import read_table, stream_table
from holdfast.sources.store import TableStore
from holdfast.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    run_stream,
)

NEW_ACTIVATIONS_TABLE = "new_activations"


def stream_new_activations(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pacing: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain one row per newly registered customer with their activation status and date.

    A spell can arrive arbitrarily long before its registration, so a stream-stream join would have
    to keep every row in state. Unioning and aggregating the two streams limits the state to two
    dates per customer.
    """
    store = TableStore(spark, target)
    existing_customers_df = read_table(spark, source, "customers")

    def process_batch(batch: MicroBatch) -> None:
        registered = LookupTable(
            batch.rows.dropna(subset="first_seen_day"), "customer_id"
        )
        if batch.is_new_to(NEW_ACTIVATIONS_TABLE):
            matched_df = registered.matching(existing_customers_df)
            new_customers_df = sort_merge_join(
                registered.rows, matched_df, "customer_id", "left_anti"
            )
            updates_df = new_customers_df.withColumn(
                "is_activated", F.col("first_spell_start").isNotNull()
            )
            store.patch(NEW_ACTIVATIONS_TABLE, updates_df, CUSTOMER_KEY, batch.stamp)

    registrations_df = stream_table(
        spark, source, "customers_delta", pacing.files_per_batch
    )
    spells_df = stage_activity(
        stream_table(spark, source, "activity_delta", pacing.files_per_batch)
    )
    event_dfs = [
        registrations_df.select(
            "customer_id", F.to_date("loaded_at").alias("first_seen_day")
        ),
        spells_df.select("customer_id", F.col("from_date").alias("first_spell_start")),
    ]
    min_date_exprs = [
        F.min(name).alias(name) for name in ("first_seen_day", "first_spell_start")
    ]
    first_dates_df = union_all(event_dfs).groupBy("customer_id").agg(*min_date_exprs)
    return run_stream(
        first_dates_df, store, NEW_ACTIVATIONS_TABLE, process_batch, pacing
    )
