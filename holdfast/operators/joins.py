"""Joins to lookup tables with one row per key, with broadcast size checks and skew handling."""

from __future__ import annotations

import math
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StructType

from holdfast.operators.coverage import single_bit_mask
from holdfast.operators.skew import SALT_COUNT_COLUMN, HotKeys
from holdfast.session import materialise

# Lookup columns are fixed-width. This many two-column rows take about 100 MB as a hash table.
MAX_BROADCAST_ROWS = 2_000_000
# Keys per 64-bit Bloom filter word. The false positive rate is 1% at the minimum, 50% at the maximum.
FEWEST_PER_WORD, MOST_PER_WORD = 4, 32

_SALT_COLUMN = "_hot_key_slice"


def sort_merge_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Sort-merge join two DataFrames that grow with the data but have few rows per key.

    Spark estimates size from compressed files and could otherwise broadcast a side that is far
    larger in memory. Periods and other per-key results are already partitioned and sorted by the
    join key, so joining them needs no extra shuffle.
    """
    return rows.join(lookup.hint("merge"), key, how)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with few rows per key, salting hot keys to mitigate skew.

    A hot key's rows are spread across salt buckets, and its lookup rows are replicated to each
    bucket. The result matches an unsalted join for inner, left, left_semi and left_anti joins.
    Passing ``hot`` avoids an extra evaluation of ``rows`` to detect hot keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated lookup rows")
    hot = hot or HotKeys.probe(rows, key)
    if not hot.exist:
        return sort_merge_join(rows, lookup, key, how)

    # Hashing the partition id spreads exact duplicates. Unlike a random salt, it is stable on retry.
    hash_columns = [
        F.col(f"`{field.name}`")
        for field in rows.schema
        if isinstance(field.dataType, NumericType | DateType)
    ]
    salt = F.hash(*hash_columns, F.spark_partition_id())
    salted_df = hot.with_slices(rows).withColumn(
        _SALT_COLUMN, F.pmod(salt, F.col(SALT_COUNT_COLUMN))
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col(SALT_COUNT_COLUMN) - 1))
    replicated_lookup = hot.with_slices(lookup).withColumn(_SALT_COLUMN, all_salts)
    return salted_df.join(
        replicated_lookup.hint("merge"), [key, _SALT_COLUMN], how
    ).drop(_SALT_COLUMN, SALT_COUNT_COLUMN)


class LookupTable:
    """A narrow table with one row per key, materialised and counted to choose a join strategy.

    A small table is broadcast, which avoids shuffling the other side. Above ``MAX_BROADCAST_ROWS``,
    :func:`salted_join` is used instead. A row with more than two columns, or with structs, counts
    as multiple rows. For inner and left semi joins, a broadcast Bloom filter within the same row
    limit drops most unmatched rows before the shuffle.
    """

    def __init__(self, rows: DataFrame, key: str) -> None:
        self.key = key
        self.rows = materialise(rows)
        self.size = self.rows.count() * math.ceil(_count_fields(rows.schema) / 2)

    @classmethod
    def of_keys(cls, rows: DataFrame, key: str) -> LookupTable:
        """Build a lookup table from the distinct keys in ``rows``."""
        return cls(rows.select(key).distinct(), key)

    def join(self, rows: DataFrame, how: str) -> DataFrame:
        """Join ``rows``, as the left side, to this table."""
        if self.size <= MAX_BROADCAST_ROWS:
            return rows.join(F.broadcast(self.rows), self.key, how)
        hot_keys = HotKeys.probe(rows, self.key)
        candidates = self._sieved(rows) if how in ("inner", "left_semi") else rows
        return salted_join(candidates, self.rows, self.key, how, hot_keys)

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in this table."""
        return self.join(rows, "left_semi").select(*rows.columns)

    def _sieved(self, rows: DataFrame) -> DataFrame:
        """Pre-filter ``rows`` with the Bloom filter where applicable; false positives may remain."""
        key_types_match = (
            rows.schema[self.key].dataType == self.rows.schema[self.key].dataType
        )
        if not key_types_match or self.size > MOST_PER_WORD * MAX_BROADCAST_ROWS:
            return rows
        word_index, mask = self._place()
        may_match = (word_index == F.col("_word")) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )
        return rows.join(F.broadcast(self._sieve), may_match, "left_semi")

    @cached_property
    def _sieve(self) -> DataFrame:
        word_index, mask = self._place()
        grouped_by_word = self.rows.groupBy(word_index.alias("_word"))
        return materialise(grouped_by_word.agg(F.bit_or(mask).alias("_bits")))

    def _place(self) -> tuple[Column, Column]:
        """Return a key's Bloom filter word index and the mask of its three hashed bit positions."""
        num_words = min(math.ceil(self.size / FEWEST_PER_WORD), MAX_BROADCAST_ROWS)
        key_hash = F.xxhash64(self.key)
        bits = [
            single_bit_mask(F.shiftright(key_hash, shift).bitwiseAND(63))
            for shift in (40, 48, 56)
        ]
        return F.pmod(key_hash, num_words), reduce(
            lambda acc, bit: acc.bitwiseOR(bit), bits
        )


def _count_fields(schema: StructType) -> int:
    nested_schemas = [
        field.dataType for field in schema if isinstance(field.dataType, StructType)
    ]
    return len(schema) + sum(map(_count_fields, nested_schemas))
