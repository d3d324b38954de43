"""Find overlapping date intervals per key without a full pairwise comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.dates import days_inclusive, week_number
from holdfast.functions.windows import (
    full_partition_frame,
    preceding_frame,
    cumulative_frame,
)
from holdfast.operators.joins import LookupTable, salted_join
from holdfast.session import materialise


def count_overlaps(intervals: DataFrame, key: str) -> DataFrame:
    """Count ``intervals`` and ``overlapping_pairs`` per key.

    A sweep line counts each pair on the start day of its later interval: a new interval overlaps
    all open intervals and all others starting that day. Pairs are never materialised, so the cost
    depends only on the row count, even for a key with billions of pairs.
    """
    boundary_events = F.posexplode(F.array("start", F.date_add("end", 1))).alias(
        "edge", "day"
    )
    start_count = F.col("starting")
    end_count = F.col("closed")
    daily_counts = (
        intervals.select(key, boundary_events)
        .groupBy(key, "day")
        .agg(
            F.count_if(F.col("edge") == 0).alias("starting"),
            F.count_if(F.col("edge") == 1).alias("closed"),
        )
    )
    cumulative_window = cumulative_frame(Window.partitionBy(key).orderBy("day"))
    open_count = F.sum(start_count - end_count).over(cumulative_window) - start_count
    same_start_pairs = F.shiftright(start_count * (start_count - 1), 1)
    return (
        daily_counts.withColumn("pairs", start_count * open_count + same_start_pairs)
        .groupBy(key)
        .agg(
            F.sum(start_count).alias("intervals"),
            F.sum("pairs").alias("overlapping_pairs"),
        )
    )


def list_overlaps(periods: DataFrame, key: str) -> DataFrame:
    """Return each key's overlapping period pairs as ``period_a``, ``period_b`` and ``shared_days``.

    ``period_a`` is the lower ``period_index``. Non-overlapping periods are filtered out by checking
    adjacent start dates, so valid data leaves nothing to join. The rest are joined on the key and
    the week in which the later period starts. This keeps the candidate count proportional to the
    output and spreads a hot key across weekly buckets; skewed buckets are also salted.
    """
    start, end = F.col("start"), F.col("end")
    window = Window.partitionBy(key).orderBy("start")
    start_days = periods.groupBy(key, start).agg(
        F.max(end).alias("end"), F.count("*").alias("starting")
    )
    has_multiple_starts = F.col("starting") > 1
    flagged_days = start_days.select(
        F.struct(key, "start").alias("day"),
        (has_multiple_starts | (F.lead(start).over(window) <= end)).alias(
            "reaches_next"
        ),
        (
            has_multiple_starts | (F.max(end).over(preceding_frame(window)) >= start)
        ).alias("is_reached"),
        F.max(start).over(full_partition_frame(window)).alias("last_start"),
    )
    keyed_periods = periods.select(
        F.struct(key, "start").alias("day"),
        F.struct(start, end, "period_index").alias("period"),
    )
    overlap_lookup = LookupTable(
        flagged_days.filter("reaches_next OR is_reached"), "day"
    )
    candidates = materialise(overlap_lookup.join(keyed_periods, "inner"))

    start_week = week_number("day.start")
    weeks = F.explode(
        F.sequence(start_week, week_number(F.least("period.end", "last_start")))
    )
    join_key = F.struct(f"day.{key}", "week").alias("meeting")
    earlier_periods = candidates.filter("reaches_next").withColumn("week", weeks)
    later_periods = candidates.filter("is_reached").withColumn("week", start_week)
    a, b = F.col("a"), F.col("b")
    pairs = salted_join(
        earlier_periods.select(join_key, F.col("period").alias("a")),
        later_periods.select(join_key, F.col("period").alias("b")),
        "meeting",
    )
    return pairs.filter((a < b) & (b.start <= a.end)).select(
        f"meeting.{key}",
        F.least(a.period_index, b.period_index).alias("period_a"),
        F.greatest(a.period_index, b.period_index).alias("period_b"),
        days_inclusive(b.start, F.least(a.end, b.end)).alias("shared_days"),
    )
