"""Combine aggregates and compute exact quantiles from histograms."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.measures import total
from holdfast.functions.windows import full_partition_frame, cumulative_frame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def sum_by_group(dfs: Iterable[DataFrame], group_cols: Sequence[str] = ()) -> DataFrame:
    """Union the DataFrames and sum every count column per group. Missing counts default to 0.

    For inputs with different count columns, this behaves like a null-safe full outer join.
    Without ``group_cols``, the result has exactly one row.
    """
    unioned_df = union_all(dfs)
    count_cols = [name for name in unioned_df.columns if name not in group_cols]
    return unioned_df.groupBy(*group_cols).agg(
        *[total(name).alias(name) for name in count_cols]
    )


def ranked_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return ``frequency``, ``rank`` and group size (``observations``) per group and value.

    ``rank`` is the cumulative frequency up to and including the value. Only distinct values are
    sorted, so this suits low-cardinality integers such as days or counts.
    """
    ordered_window = Window.partitionBy(*group_cols).orderBy(value_col)
    cumulative_window = cumulative_frame(ordered_window)
    full_window = full_partition_frame(ordered_window)
    histogram_df = df.groupBy(*group_cols, value_col).agg(
        F.count("*").alias("frequency")
    )
    return histogram_df.withColumns(
        {
            "rank": F.sum("frequency").over(cumulative_window),
            "observations": F.sum("frequency").over(full_window),
        }
    )


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate a ranked histogram to the smallest value whose rank is at least ``rank``."""
    return F.min(F.when(F.col("rank") >= rank, F.col(value_col)))


def exact_median(value_col: str) -> Column:
    """Aggregate a ranked histogram to its median, averaging the middle pair for even counts."""
    observations = F.col("observations")
    return (
        value_at_rank(value_col, observations / 2)
        + value_at_rank(value_col, (observations + 1) / 2)
    ) / 2
