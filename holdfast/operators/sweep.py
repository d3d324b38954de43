"""Count open intervals at each step with a sweep line, avoiding a join to a calendar table.

Each interval emits +1 at its start and -1 after its end. These deltas are summed per group and step
before the shuffle, and a running total recovers the counts. The cost scales with the number of
intervals rather than their length, and the running total of a group reads at most one row per
step.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.windows import cumulative_frame
from holdfast.operators.intervals import is_period_start


@dataclass(frozen=True)
class Span:
    """The steps at which a row counts: empty if ``first`` is null, open-ended if ``last`` is."""

    first: Column
    last: Column

    @classmethod
    def whole(cls) -> Span:
        """Return a span covering the row's full interval, from ``start`` to ``end``."""
        return cls(F.col("start"), F.col("end"))

    @classmethod
    def at(cls, step: Column) -> Span:
        """Return a span covering a single step."""
        return cls(step, step)

    @classmethod
    def since(cls, step: Column) -> Span:
        """Return an open-ended span starting at ``step``."""
        typed_null = F.when(F.lit(False), step)
        return cls(step, typed_null)

    @classmethod
    def newly_covered(cls, window: int = 1, tolerance: int = 0) -> Span:
        """Return the active steps that a timeline or period row adds to its key's earlier rows.

        A key is active at a step if it was covered in the trailing ``window`` steps. As these spans
        never overlap within a key, counting them gives exact distinct counts.
        """
        after_previous_window = F.col("previous_end") + window
        start_after_gap = F.greatest("start", after_previous_window)
        first = F.when(is_period_start(tolerance), start_after_gap).otherwise(
            after_previous_window
        )
        return cls(first, F.col("end") + (window - 1))

    def only_if(self, condition: Column) -> Span:
        """Return this span for rows that match ``condition``, and an empty span otherwise."""
        return Span(F.when(condition, self.first), self.last)


def count_open_by_interval(
    df: DataFrame,
    group_cols: Sequence[str],
    spans: Mapping[str, Span],
    *,
    last: date | int,
    first: date | int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Count open spans per group, with one row per interval in which all counts are constant.

    Returns ``group_cols``, ``start``, ``end`` and, for each span, its count and the count at the
    previous step (``<name>_before``). A group's intervals are contiguous through ``last``. They
    start at its earliest span, or at ``first`` if given, in which case every group appears, even
    with no span in range. Each row contributes 1, or the value of its ``weight`` column.
    """
    # Boundary 2i opens span i and boundary 2i + 1 closes it. An extra boundary at ``first`` has a
    # delta of zero and ensures that the row's group appears at that step.
    boundaries = [
        boundary
        for span in spans.values()
        for boundary in _span_boundaries(span, first, last)
    ]
    if first is not None:
        boundaries.append(F.lit(first))
    boundary = F.col("_edge")
    row_weight = F.col(weight) if weight else F.lit(1)
    deltas = [
        F.sum(
            F.when(boundary == 2 * i, row_weight)
            .when(boundary == 2 * i + 1, -row_weight)
            .otherwise(0)
        )
        for i in range(len(spans))
    ]
    deltas_df = (
        df.select("*", F.posexplode(F.array(*boundaries)).alias("_edge", "_step"))
        .filter(F.col("_step") <= F.lit(last))
        .groupBy(*group_cols, F.col("_step").alias("start"))
        .agg(*[delta.alias(name) for name, delta in zip(spans, deltas)])
    )
    ordered_window = Window.partitionBy(*group_cols).orderBy("start")
    cumulative_window = cumulative_frame(ordered_window)
    return deltas_df.select(
        *group_cols,
        "start",
        F.coalesce(F.lead("start").over(ordered_window) - 1, F.lit(last)).alias("end"),
        *[F.sum(name).over(cumulative_window).alias(name) for name in spans],
        *[
            (F.sum(name).over(cumulative_window) - F.col(name)).alias(f"{name}_before")
            for name in spans
        ],
    )


def count_open_by_step(
    df: DataFrame,
    group_cols: Sequence[str],
    spans: Mapping[str, Span],
    *,
    last: date | int,
    first: date | int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Like :func:`count_open_by_interval`, but one row per group and ``step``, including zeros."""
    counts_df = count_open_by_interval(
        df, group_cols, spans, last=last, first=first, weight=weight
    )
    return counts_df.select(
        *group_cols, F.explode(F.sequence("start", "end")).alias("step"), *spans
    )


def calendar_days(spark: SparkSession, first: date, last: date) -> DataFrame:
    """Build a date spine with one row per ``day``, so reports list every day even without data."""
    offsets_df = spark.range((last - first).days + 1, numPartitions=1)
    return offsets_df.select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("day")
    )


def _span_boundaries(
    span: Span, first: date | int | None, last: date | int
) -> list[Column]:
    """Return a span's start and exclusive end, or nulls if it is entirely out of range."""
    start = span.first
    if first is not None:
        start = F.when(start < F.lit(first), F.lit(first)).otherwise(start)
    is_in_range = start <= F.least(span.last, F.lit(last))
    return [F.when(is_in_range, start), F.when(is_in_range, span.last + 1)]
