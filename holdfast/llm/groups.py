"""Skew-tolerant joins, aggregates and running totals for groups too large for a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.session import get_shuffle_partitions

# Running totals use up to 2**14 buckets per key, so the per-key window sees one row per bucket.
SALT_BITS = 14


def striped_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Run a salted inner or left join of skewed ``rows`` to a ``lookup_df`` with few rows per key.

    Hashing ``salt_by`` spreads each key over one salt bucket per shuffle partition, and its lookup
    rows are replicated to every non-empty bucket. This needs no hot key estimation, but scans
    ``rows`` twice, so it should be checkpointed first.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a striped join is inner or left, not {how}")
    salted_df = _with_salt(rows, salt_by).withColumn(
        "_stripe", F.col("_stripe").cast("int")
    )
    replicated_df = (
        salted_df.select(key, "_stripe").distinct().join(lookup_df.hint("merge"), key)
    )
    # Partition by id: hash partitioning would give some tasks several buckets and others none.
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    left, right = (
        df.repartitionById(num_partitions, "_stripe")
        for df in (salted_df, replicated_df)
    )
    return left.join(right.hint("merge"), [key, "_stripe"], how).drop("_stripe")


def with_group_totals(
    rows: DataFrame,
    key: str,
    salt_by: str,
    **aggregations: tuple[Callable[..., Column], Column],
) -> DataFrame:
    """Add group aggregates to each row, like a window partitioned by the non-null ``key``.

    Each aggregation is a (function, column) pair, where the function must be able to merge its own
    partial results (sum, min or max). Hashing ``salt_by`` spreads each group over one salt bucket
    per shuffle partition.
    """
    salted_df = _with_salt(rows, salt_by)
    partial_df = salted_df.groupBy(key, "_stripe").agg(
        *[agg_fn(value).alias(name) for name, (agg_fn, value) in aggregations.items()]
    )
    key_window = Window.partitionBy(key)
    totals_df = partial_df.withColumns(
        {
            name: agg_fn(name).over(key_window)
            for name, (agg_fn, _) in aggregations.items()
        }
    )
    return salted_df.join(totals_df.hint("merge"), [key, "_stripe"]).drop("_stripe")


def with_preceding_total(
    rows: DataFrame, key: str, order_by: Sequence[str], amount: Column, output_col: str
) -> DataFrame:
    """Add a running total of ``amount`` per non-null ``key``, excluding the current row.

    The first ``order_by`` column must be a 64-bit hash. Its high bits split each group into range
    buckets, which are summed independently and then offset by the total of the preceding buckets.
    """

    def sum_preceding(value: Column, window: Window) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value).over(frame), F.lit(0))

    bucketed_df = rows.withColumn("_stripe", F.shiftright(order_by[0], 64 - SALT_BITS))
    bucket_totals_df = bucketed_df.groupBy(key, "_stripe").agg(
        F.sum(amount).alias("_shift")
    )
    key_window = Window.partitionBy(key).orderBy("_stripe")
    offsets_df = bucket_totals_df.withColumn(
        "_shift", sum_preceding(F.col("_shift"), key_window)
    )
    bucket_window = Window.partitionBy(key, "_stripe").orderBy(*order_by)
    joined_df = bucketed_df.join(offsets_df.hint("merge"), [key, "_stripe"])
    running_total = F.col("_shift") + sum_preceding(amount, bucket_window)
    return joined_df.withColumn(output_col, running_total).drop("_stripe", "_shift")


def _with_salt(rows: DataFrame, salt_by: str) -> DataFrame:
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    return rows.withColumn("_stripe", F.pmod(F.xxhash64(salt_by), num_partitions))
