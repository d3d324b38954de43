"""Merge each key's intervals into continuous periods."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from holdfast.functions.windows import (
    full_partition_frame,
    preceding_frame,
    cumulative_frame,
)
from holdfast.operators.skew import HotKeys


def interval_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over a key's intervals. ``end`` breaks ties to keep retries deterministic."""
    return Window.partitionBy(*keys).orderBy("start", "end")


def overlaps(first_day: date, last_day: date) -> Column:
    """True if the interval overlaps the inclusive range from ``first_day`` to ``last_day``."""
    return (F.col("start") <= F.lit(last_day)) & (F.col("end") >= F.lit(first_day))


def truncate_intervals(intervals: DataFrame, last_step: date | int) -> DataFrame:
    """Clip intervals at ``last_step``, dropping those that start after it."""
    filtered_df = intervals.filter(F.col("start") <= F.lit(last_step))
    return filtered_df.withColumn("end", F.least("end", F.lit(last_step)))


def longest_per_start(
    intervals: DataFrame, keys: Sequence[str], *extra: Column
) -> DataFrame:
    """Return the longest interval per key and start, with any ``extra`` aggregates.

    Shorter intervals with the same start add no coverage. Dropping them mitigates skew: a hot key's
    rows are partially aggregated before the shuffle and spread over one group per distinct start.
    """
    return intervals.groupBy(*keys, "start").agg(F.max("end").alias("end"), *extra)


def previous_end(keys: Sequence[str]) -> Column:
    """Return the maximum end of the key's preceding intervals, or null for its first interval."""
    return F.max("end").over(preceding_frame(interval_window(keys)))


def build_timeline(
    intervals: DataFrame, keys: Sequence[str], hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return each key's intervals with a ``previous_end`` column.

    Gaps, period counts and newly covered steps can all be derived from individual timeline rows,
    so summaries and sweep-line counts don't need to merge them into periods first.
    """
    return _deduplicate_hot_key_intervals(intervals, keys, hot_keys).withColumn(
        "previous_end", previous_end(keys)
    )


def is_period_start(tolerance: int = 0) -> Column:
    """True for a key's first row or one starting over ``tolerance`` steps after ``previous_end``."""
    return F.coalesce(F.col("start") > F.col("previous_end") + tolerance, F.lit(True))


def first_period_end(tolerance: int = 0) -> Column:
    """Return an aggregate expression for the end of the first period in a key's timeline."""
    previous_period_end = F.when(is_period_start(tolerance), F.col("previous_end"))
    return F.coalesce(F.min(previous_period_end), F.max("end"))


def period_index(keys: Sequence[str], tolerance: int = 0) -> Column:
    """Return the 1-based index of the period that a timeline row belongs to."""
    # The default RANGE frame gives tied rows the same index, regardless of which starts the period.
    return F.count_if(is_period_start(tolerance)).over(interval_window(keys))


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    tolerance: int = 0,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Merge each key's intervals into periods; see :func:`sessionize_intervals` for the schema."""
    return sessionize_intervals(
        _deduplicate_hot_key_intervals(intervals, keys, hot_keys), keys, tolerance
    )


def sessionize_intervals(
    intervals: DataFrame, keys: Sequence[str], tolerance: int = 0
) -> DataFrame:
    """Merge intervals into periods, assuming each key's rows fit in one task.

    Returns the keys, ``period_index``, ``start`` and ``end``, along with ``previous_end``,
    ``next_start`` and the key's ``first_start``.

    Only intervals that start a period are kept. Each carries the end of the preceding period, so
    a period's end comes from the next row's ``previous_end`` and no further group-by is needed.
    """
    period_starts = intervals.select(
        *keys,
        "start",
        previous_end(keys).alias("previous_end"),
        F.max("end")
        .over(full_partition_frame(interval_window(keys)))
        .alias("final_end"),
    ).filter(is_period_start(tolerance))
    window = Window.partitionBy(*keys).orderBy("start")
    return period_starts.select(
        *keys,
        F.row_number().over(window).cast("long").alias("period_index"),
        "start",
        F.coalesce(F.lead("previous_end").over(window), "final_end").alias("end"),
        "previous_end",
        F.lead("start").over(window).alias("next_start"),
        F.first("start").over(cumulative_frame(window)).alias("first_start"),
    )


def _deduplicate_hot_key_intervals(
    intervals: DataFrame, keys: Sequence[str], hot_keys: HotKeys | None
) -> DataFrame:
    """Keep the longest interval per start for ``hot_keys``, or for all keys if not provided."""
    df = intervals.select(*keys, "start", "end")
    deduplicate = partial(longest_per_start, keys=keys)
    return hot_keys.combine(df, deduplicate) if hot_keys else deduplicate(df)
