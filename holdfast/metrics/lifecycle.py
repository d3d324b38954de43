"""Customer churn, reactivation and lifecycle transition metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.dates import days_between, month_start
from holdfast.operators.sweep import Span, count_open_by_step, count_open_by_interval
from holdfast.params import ALL_CUSTOMERS, Segment
from holdfast.warehouse import Source, Warehouse

STATES = ("new", "retained", "reactivated", "churned", "dormant")
NEW, RETAINED, REACTIVATED, CHURNED, DORMANT = STATES

# Effectively unbounded: exceeds the number of months in the supported date range.
MAX_TENURE = 12 * 10_000


def customer_churn_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return periods that ended before the snapshot, with any return date as of the snapshot."""
    warehouse = Warehouse.of(spark, source)
    snapshot_date = warehouse.params.snapshot_date
    return_date = F.when(F.col("next_start") <= snapshot_date, F.col("next_start"))
    return warehouse.periods.filter(F.col("end") < snapshot_date).select(
        "customer_id",
        "period_index",
        F.col("end").alias("last_day"),
        (F.col("period_index") == 1).alias("is_first_churn"),
        return_date.alias("return_date"),
        days_between("end", return_date).alias("gap_days"),
    )


def reactivations_by_month(
    spark: SparkSession, source: Source, segment: Segment = ALL_CUSTOMERS
) -> DataFrame:
    """Count reactivations and restarts per month.

    ``reactivated`` customers return after a full inactive month. A *restart* is the start of any
    period after the first, regardless of gap length, so every reactivation is also a restart.
    """
    warehouse = Warehouse.of(spark, source)
    periods = warehouse.month_periods(segment)
    start = F.col("start")
    is_restart = F.col("period_index") > 1
    is_last_of_month = ~F.col("next_start").eqNullSafe(start)
    spans = {
        "reactivated": Span.at(start).only_if(start > F.col("previous_end") + 1),
        "restarted_customers": Span.at(start).only_if(is_restart & is_last_of_month),
        "restarted_periods": Span.at(start).only_if(is_restart),
    }
    # Also count all period starts so the series begins at the earliest active month.
    counts = count_open_by_step(
        periods,
        (),
        {**spans, "starts": Span.at(start)},
        last=warehouse.params.last_complete_month,
    )
    return counts.select(month_start("step").alias("month"), *spans)


def churn_by_tenure(
    spark: SparkSession, source: Source, segment: Segment = ALL_CUSTOMERS
) -> DataFrame:
    """Return the monthly churn rate by months since acquisition.

    ``at_risk`` counts customers active in the previous month. Only complete months are included.
    """
    warehouse = Warehouse.of(spark, source)
    last_month = warehouse.params.last_complete_month
    cohort = F.col("first_start")
    churn_month = F.col("end") + 1
    spans = {
        "at_risk": Span(
            F.col("start") + 1 - cohort,
            F.least(churn_month, F.lit(last_month)) - cohort,
        ),
        "churned": Span.at(churn_month - cohort).only_if(churn_month <= last_month),
    }
    counts = count_open_by_interval(
        warehouse.month_runs(last_month, segment), (), spans, last=MAX_TENURE
    )
    return counts.filter(F.col("at_risk") > 0).select(
        F.explode(F.sequence("start", F.col("end").cast("long"))).alias("tenure"),
        *spans,
        (F.col("churned") / F.col("at_risk")).alias("churn_rate"),
    )


def winback_curve(
    spark: SparkSession, source: Source, segment: Segment = ALL_CUSTOMERS
) -> DataFrame:
    """Return cumulative win-back counts and rates by churn month and months since churn."""
    warehouse = Warehouse.of(spark, source)
    last_month = warehouse.params.last_complete_month
    churn_events = warehouse.month_runs(last_month, segment).withColumn(
        "churn", F.col("end") + 1
    )
    spans = {
        "churned": Span.since(F.col("churn") + 1),
        "returned": Span.since(F.col("next_start")),
    }
    return count_open_by_step(churn_events, ["churn"], spans, last=last_month).select(
        month_start("churn").alias("churn_month"),
        (F.col("step") - F.col("churn")).cast("long").alias("months_since"),
        *spans,
        F.try_divide("returned", "churned").alias("winback_rate"),
    )


def lifecycle_transitions(
    spark: SparkSession, source: Source, segment: Segment = ALL_CUSTOMERS
) -> DataFrame:
    """Count monthly transitions between new, retained, reactivated, churned and dormant states.

    ``share`` is the fraction of the previous month's ``from_state`` customers making the transition.
    """
    warehouse = Warehouse.of(spark, source)
    last_month = warehouse.params.last_complete_month
    transitions = count_transitions(
        warehouse.month_runs(last_month, segment), last_month
    ).dropna(subset="from_state")
    from_state_total = F.sum("customers").over(
        Window.partitionBy("month", "from_state")
    )
    return transitions.withColumn("share", F.col("customers") / from_state_total)


def count_transitions(runs: DataFrame, last_month: int) -> DataFrame:
    """Count customers per ``month``, ``from_state`` (null for new customers) and ``to_state``.

    A run of active months and the start of the next run determine a customer's state for every
    month in between. Identical runs are pre-aggregated, then expanded into a few transition spans.
    """
    start = F.col("start")
    end = F.col("end")
    next_start = F.col("back")
    entry_state = F.when(F.col("is_first"), NEW).otherwise(REACTIVATED)
    last_active_state = F.when(end == start, entry_state).otherwise(RETAINED)
    last_inactive_state = F.when(next_start == end + 2, CHURNED).otherwise(DORMANT)
    transitions = [
        _transition_struct(None, NEW, F.when(F.col("is_first"), start), start),
        _transition_struct(entry_state, RETAINED, start + 1, F.least(start + 1, end)),
        _transition_struct(RETAINED, RETAINED, start + 2, end),
        _transition_struct(last_active_state, CHURNED, end + 1, end + 1),
        _transition_struct(CHURNED, DORMANT, end + 2, F.least(end + 2, next_start - 1)),
        _transition_struct(DORMANT, DORMANT, end + 3, next_start - 1),
        _transition_struct(last_inactive_state, REACTIVATED, next_start, next_start),
    ]
    distinct_runs = runs.groupBy(
        "start",
        "end",
        F.coalesce("next_start", F.lit(last_month + 1)).alias("back"),
        (F.col("period_index") == 1).alias("is_first"),
    ).agg(F.count("*").alias("runs"))
    counts = count_open_by_step(
        distinct_runs.select("runs", F.inline(F.array(*transitions))),
        ["from_state", "to_state"],
        {"customers": Span.whole()},
        last=last_month,
        weight="runs",
    )
    return counts.filter(F.col("customers") > 0).select(
        month_start("step").alias("month"), "from_state", "to_state", "customers"
    )


def _transition_struct(
    from_state: Column | str | None, to_state: str, first: Column, last: Column
) -> Column:
    return F.struct(
        F.lit(from_state).cast("string").alias("from_state"),
        F.lit(to_state).alias("to_state"),
        first.alias("start"),
        last.alias("end"),
    )
