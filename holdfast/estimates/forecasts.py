"""Lifecycle forecasts and nowcasts of daily active customers."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.dates import EPOCH, first_day_of
from holdfast.functions.measures import total
from holdfast.metrics.lifecycle import STATES, count_transitions
from holdfast.models.periods import CUSTOMER_KEY
from holdfast.models.staging import as_spells
from holdfast.operators.coverage import get_covered_intervals
from holdfast.operators.intervals import overlaps
from holdfast.operators.sweep import Span, calendar_days, count_open_by_step
from holdfast.operators.totals import sum_by_group
from holdfast.params import ALL_CUSTOMERS, Params, Segment
from holdfast.session import create_small_df
from holdfast.sources.extract import Extract
from holdfast.warehouse import Source, Warehouse

# Months of history used to estimate the forecast's transition rates.
POOLED_MONTHS = 12
# Complete days before the under-counted tail that are used to fit the nowcast's trend.
TREND_DAYS = 56


def lifecycle_forecast(
    spark: SparkSession,
    source: Source,
    segment: Segment = ALL_CUSTOMERS,
    months: int = 12,
) -> DataFrame:
    """Forecast monthly customers per state with a Markov chain of last year's transition rates.

    New customers are not modelled, so every month sums to the customer base of the last complete month.
    """
    warehouse = Warehouse.of(spark, source)
    last_month = warehouse.params.last_complete_month
    transitions = (
        count_transitions(warehouse.month_runs(last_month, segment), last_month)
        .filter(F.col("month") > first_day_of(last_month - POOLED_MONTHS))
        .groupBy("from_state", "to_state")
        .agg(
            F.sum("customers").alias("pooled"),
            total(
                F.when(F.col("month") == first_day_of(last_month), F.col("customers"))
            ).alias("latest"),
        )
    )
    # Safe to collect: there is at most one row for each pair of the five states.
    transition_counts = np.zeros((len(STATES), len(STATES)))
    initial_counts = np.zeros(len(STATES))
    for row in transitions.collect():
        initial_counts[STATES.index(row.to_state)] += row.latest
        if row.from_state is not None:
            transition_counts[
                STATES.index(row.from_state), STATES.index(row.to_state)
            ] = row.pooled
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    rows = [
        (first_day_of(last_month + horizon), state, expected)
        for horizon in range(1, months + 1)
        for state, expected in zip(
            STATES, initial_counts @ np.linalg.matrix_power(transition_matrix, horizon)
        )
    ]
    return create_small_df(
        spark, rows, "month date, state string, expected_customers double"
    )


def snapshot_tail_nowcast(
    spark: SparkSession, source: Source, delivery: Extract | None = None
) -> DataFrame:
    """Estimate DAU for the extract's incomplete final days and compare with post-delivery counts.

    ``delivery`` defaults to the one in the extract directory and does not affect the estimate.
    """
    warehouse = Warehouse.of(spark, source)
    extract = warehouse.extract
    params = warehouse.params
    updated_spells = as_spells(
        extract.with_delivery(delivery or extract.next_delivery()).activity
    )
    later_dau = _count_daily_active_customers(
        updated_spells, params.window_start, params.snapshot_date, "later_dau"
    )
    comparison = nowcast_tail(warehouse.spells, params).join(later_dau, "day")
    return comparison.select(
        "day", "observed_dau", "later_dau", "estimated_dau"
    ).orderBy("day")


def nowcast_tail(spells: DataFrame, params: Params) -> DataFrame:
    """Return observed and estimated daily active customers in the snapshot's active window.

    An ongoing spell is exported only up to its last billing date, so these days are under-counted.
    The estimate extrapolates the least-squares trend of the preceding complete weeks, with the
    observed count as a lower bound.
    """
    first_day = params.window_start - timedelta(days=TREND_DAYS)
    daily_counts = _count_daily_active_customers(
        spells, first_day, params.snapshot_date, "observed_dau"
    )
    offset = F.datediff("day", F.lit(params.window_start))
    observed = F.col("observed_dau")
    # An unpartitioned window is safe here: the input is one row per day for a few weeks.
    complete_dau = F.when(offset < 0, observed)
    global_window = Window.partitionBy()
    intercept = F.regr_intercept(complete_dau, offset).over(global_window)
    slope = F.regr_slope(complete_dau, offset).over(global_window)
    estimated = daily_counts.withColumn(
        "estimated_dau", F.greatest(observed, intercept + slope * offset)
    )
    return estimated.filter(offset >= 0)


def _count_daily_active_customers(
    spells: DataFrame, first_day: date, last_day: date, name: str
) -> DataFrame:
    """Count distinct active customers per day. Intended for ranges of a few months."""
    spells_in_range = spells.filter(overlaps(first_day, last_day)).withColumns(
        {
            "start": F.unix_date(F.greatest("start", F.lit(first_day))),
            "end": F.unix_date("end"),
        }
    )
    last_step = (last_day - EPOCH).days
    counts = count_open_by_step(
        get_covered_intervals(spells_in_range, CUSTOMER_KEY, last_step),
        (),
        {name: Span.whole()},
        last=last_step,
    )
    daily_counts = counts.select(F.date_from_unix_date("step").alias("day"), name)
    return sum_by_group(
        [daily_counts, calendar_days(spells.sparkSession, first_day, last_day)], ["day"]
    )
