"""Sharding by weighted rendezvous hashing.

Each record is assigned to the shard with the highest score, which depends only on the record's key,
the shard's index and its weight (Thaler and Ravishankar 1998, with the logarithmic weighting of
Schindelhauer and Schomaker 2005). Adding a shard, or changing one weight, therefore moves records
only into or out of that shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.corpus import checkpoint, text_or_empty
from holdfast.llm.groups import with_preceding_total

# A stored record consists of its text and an eight-byte id.
ID_BYTES = 8


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Return the shard for a key. Shard ``i`` receives keys in proportion to ``weights[i]``.

    Keys are hashed as strings, so their type doesn't matter, and null is a valid key. A weight of 0
    disables a shard without renumbering the others. Ties go to the higher shard index.
    """
    if not any(weights) or min(weights) < 0:
        raise ValueError(
            "weights must not be negative, and one at least must be positive"
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key.cast("string"), shard), 12) + 0.5
        ) / 2.0**52
        return F.struct((weight / -F.log(uniform)).alias("bid"), shard.alias("shard"))

    return F.array_max(F.transform(F.lit([float(w) for w in weights]), score_shard))[
        "shard"
    ]


def assign_shards(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Build the shard manifest: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Slots are consecutive from 0 and ordered by id hash, which gives each shard a pseudorandom
    order. Rows with duplicate or null ids share a shard but get distinct slots. The text column is
    never shuffled.
    """
    records = docs.select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + ID_BYTES).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        shard_of(F.col("doc_id"), weights).alias("shard"),
        _doc_id_hash().alias("rank"),
    )
    sort_cols = ["rank", "doc_id", "size", "text_crc32"]
    manifest = with_preceding_total(
        checkpoint(records), "shard", sort_cols, F.lit(1), "slot"
    )
    return manifest.select("doc_id", "size", "text_crc32", "shard", "slot")


def write_shards(docs: DataFrame, weights: Sequence[float], output_dir: str) -> None:
    """Write the documents to a new directory as Parquet, partitioned by ``shard``.

    Multiple tasks write each shard; reading its files in name order yields rows in slot order. An
    existing ``shard`` column is overwritten.
    """
    sort_cols = [F.col("shard"), _doc_id_hash(), F.col("doc_id")]
    sharded_df = docs.withColumn("shard", shard_of(F.col("doc_id"), weights))
    sorted_df = sharded_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _doc_id_hash() -> Column:
    return F.xxhash64(F.col("doc_id").cast("string"))
