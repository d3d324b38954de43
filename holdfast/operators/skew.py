"""Detect skewed keys that have too many rows for one task, and process them separately.

Key frequencies are estimated from a small sample of the key column. The estimates only affect how
work is distributed; results always include every row and don't depend on them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.session import get_shuffle_partitions

# Minimum row count for a hot key. This is far below what would overload a task, so the sample,
# which contains about 20 rows of a key this size, won't miss significant skew.
HOT_KEY_ROWS = 10_000
SAMPLE_FRACTION = 0.002
# Salt buckets are sized so that this many make up the input of an average shuffle task.
SALT_BUCKETS_PER_TASK = 8

SALT_COUNT_COLUMN = "_hot_key_slices"
_VALUE_COLUMN = "_hot_key_value"


@dataclass(frozen=True)
class HotKeys:
    """The values of a ``key`` column, including null, that need more than one salt bucket.

    ``listed`` has two columns, the value and its salt bucket count, and is None if no key is hot.
    A table fills ``SALT_BUCKETS_PER_TASK`` buckets per task, so regardless of its size it has at
    most that many hot keys times the number of shuffle partitions. The list is safe to broadcast.
    """

    key: str
    listed: DataFrame | None = None

    @classmethod
    def probe(cls, df: DataFrame, key: str) -> HotKeys:
        """Detect the hot keys in one column."""
        return cls.probe_each(df, [key])[key]

    @classmethod
    def probe_each(cls, df: DataFrame, keys: Sequence[str]) -> dict[str, HotKeys]:
        """Detect the hot keys in several columns of the same type, in a single scan."""
        spark = df.sparkSession
        sample_count = F.col("count")
        sample_df = df.select(*keys).sample(SAMPLE_FRACTION, seed=0)
        values_df = sample_df.select(
            F.posexplode(F.array(*keys)).alias("column", "value")
        )
        total_buckets = (
            len(keys) * SALT_BUCKETS_PER_TASK * get_shuffle_partitions(spark)
        )
        num_partitions = math.ceil(total_buckets * SAMPLE_FRACTION)
        counts_df = (
            values_df.groupBy("column", "value").count().coalesce(num_partitions)
        )
        salt_count = F.ceil(
            sample_count * total_buckets / counts_df.agg(F.sum(sample_count)).scalar()
        ).cast("int")
        candidates_df = counts_df.filter(
            sample_count > SAMPLE_FRACTION * HOT_KEY_ROWS
        ).withColumn("slices", salt_count)
        all_hot_keys = candidates_df.filter(F.col("slices") > 1).toArrow()
        hot_keys_by_column = {
            key: all_hot_keys.filter(pc.field("column") == column_index).select(
                ["value", "slices"]
            )
            for column_index, key in enumerate(keys)
        }
        return {
            key: cls(key, spark.createDataFrame(hot_keys) if len(hot_keys) else None)
            for key, hot_keys in hot_keys_by_column.items()
        }

    @property
    def exist(self) -> bool:
        return self.listed is not None

    def with_slices(self, df: DataFrame) -> DataFrame:
        """Add ``SALT_COUNT_COLUMN``, which defaults to 1 for keys that aren't hot."""
        joined_df = self._join(df, "left").drop(_VALUE_COLUMN)
        return joined_df.withColumn(
            SALT_COUNT_COLUMN, F.coalesce(SALT_COUNT_COLUMN, F.lit(1))
        )

    def combine(
        self, df: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Pre-aggregate hot keys with ``aggregate``, which should reduce each key to a few rows.

        Rows with other keys skip the extra shuffle.
        """
        if not self.exist:
            return df
        regular_df, hot_df = self.split(df)
        return regular_df.unionByName(aggregate(hot_df))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split into regular-key rows and hot-key rows. Requires at least one hot key."""
        return self._join(df, "left_anti"), self._join(df, "left_semi")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        is_hot_key = F.col(self.key).eqNullSafe(F.col(_VALUE_COLUMN))
        return df.join(
            F.broadcast(self.listed.toDF(_VALUE_COLUMN, SALT_COUNT_COLUMN)),
            is_hot_key,
            how,
        )
