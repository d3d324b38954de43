"""Ingest incoming spells and monitor the data quality of daily loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.measures import total
from holdfast.models.staging import (
    has_null_date,
    has_reversed_dates,
    has_valid_date_range,
)
from holdfast.operators.joins import LookupTable, sort_merge_join
from holdfast.operators.totals import union_all
from holdfast.params import DEFAULT_PARAMS, Params
from holdfast.session import materialise
from holdfast.sources.extract import read_table, stream_table
from holdfast.sources.store import TableStore
from holdfast.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    deduplicate_stream,
    run_stream,
)

SPELL_COLUMNS = ("customer_id", "subscription_id", "from_date", "to_date")
OUTCOME_TABLES = {
    "rejected": "quarantined_spells",
    "known": "known_spells",
    "accepted": "accepted_spells",
}
DAILY_LOADS = "daily_loads"

_LOAD_COUNT_COLUMNS = (
    "row_count",
    "null_date_rows",
    "reversed_rows",
    "orphan_rows",
    "late_rows",
)


def stream_spell_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pacing: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest each distinct spell once and return all ingested spells with their ``outcome``.

    Malformed rows are quarantined, rows already in the extract go to the known spells table, and
    the rest are appended to the accepted spells table. Redelivered rows are ignored.
    """
    store = TableStore(spark, target)
    extract = read_table(spark, source, "activity")

    def process_batch(batch: MicroBatch) -> None:
        classified_df = materialise(classify_spells(materialise(batch.rows), extract))
        for outcome, table in OUTCOME_TABLES.items():
            if batch.is_new_to(table):
                outcome_df = classified_df.filter(F.col("outcome") == outcome).drop(
                    "outcome"
                )
                store.append(table, outcome_df, batch.stamp)

    stream_df = stream_table(spark, source, "activity_delta", pacing.files_per_batch)
    spells_df = deduplicate_stream(stream_df.select(*SPELL_COLUMNS))
    run_stream(spells_df, store, OUTCOME_TABLES["accepted"], process_batch, pacing)
    return union_all(
        store.read(table).withColumn("outcome", F.lit(outcome))
        for outcome, table in OUTCOME_TABLES.items()
    )


def classify_spells(incoming_df: DataFrame, extract: DataFrame) -> DataFrame:
    """Add an ``outcome`` (rejected, known or accepted) to deduplicated incoming rows.

    The extract scan is limited to the incoming date range, and only rows for the incoming
    subscriptions are compared.
    """
    min_date, max_date = (
        incoming_df.filter(has_valid_date_range())
        .agg(F.min("to_date"), F.max("to_date"))
        .first()
    )
    in_range_df = extract.filter(
        F.col("to_date").between(F.lit(min_date), F.lit(max_date))
    )
    candidates_df = LookupTable.of_keys(incoming_df, "subscription_id").matching(
        in_range_df
    )
    existing_df = candidates_df.distinct().withColumn("is_known", F.lit(True))
    outcome = (
        F.when(has_null_date() | has_reversed_dates(), "rejected")
        .when(F.col("is_known"), "known")
        .otherwise("accepted")
    )
    joined_df = incoming_df.join(existing_df.hint("merge"), list(SPELL_COLUMNS), "left")
    return joined_df.select(*SPELL_COLUMNS, outcome.alias("outcome"))


def stream_load_monitor(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pacing: TriggerConfig = AVAILABLE_NOW,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Track volume, malformed rows, orphan rows and late arrivals per load day.

    A spell is late if it arrives at least one full active window after its end date.
    """
    store = TableStore(spark, target)
    customer_tables = ("customers", "customers_delta")
    customers = union_all(read_table(spark, source, name) for name in customer_tables)

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(DAILY_LOADS):
            counts = compute_load_metrics(
                batch.rows, customers, params.active_window_days
            )
            combined_df = union_all([batch.stored(DAILY_LOADS, like=counts), counts])
            store.replace(DAILY_LOADS, _aggregate_by_load_day(combined_df), batch.stamp)

    stream_df = stream_table(spark, source, "activity_delta", pacing.files_per_batch)
    return run_stream(stream_df, store, DAILY_LOADS, process_batch, pacing)


def compute_load_metrics(
    incoming_df: DataFrame, customers: DataFrame, late_after_days: int
) -> DataFrame:
    """Compute daily load metrics, aggregating by day and customer before joining ``customers``."""
    load_day = F.to_date("loaded_at")
    delay_days = F.when(
        has_valid_date_range(), F.datediff(load_day, "to_date").cast("long")
    )
    per_customer_df = incoming_df.groupBy(
        load_day.alias("load_day"), "customer_id"
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(has_null_date()).alias("null_date_rows"),
        F.count_if(has_reversed_dates()).alias("reversed_rows"),
        F.count_if(delay_days >= late_after_days).alias("late_rows"),
        F.max(delay_days).alias("max_delay_days"),
    )
    matched_customers_df = LookupTable.of_keys(incoming_df, "customer_id").matching(
        customers
    )
    record_counts_df = matched_customers_df.groupBy("customer_id").agg(
        F.count("*").alias("records")
    )
    orphan_rows = F.when(F.col("records").isNull(), F.col("row_count"))
    joined_df = sort_merge_join(
        per_customer_df, record_counts_df, "customer_id", "left"
    )
    return _aggregate_by_load_day(joined_df.withColumn("orphan_rows", orphan_rows))


def _aggregate_by_load_day(counts: DataFrame) -> DataFrame:
    return counts.groupBy("load_day").agg(
        *[total(name).alias(name) for name in _LOAD_COUNT_COLUMNS],
        F.max("max_delay_days").alias("max_delay_days"),
    )
