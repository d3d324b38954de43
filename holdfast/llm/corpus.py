"""Utilities for reading a corpus, building row keys and applying per-row operator decisions."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.joins import LookupTable
from holdfast.session import tune_shuffle_partitions, materialise
from holdfast.sources.files import SharedPath

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Text expands far less than ids and dates when read, so each partition can take more input bytes.
TEXT_BYTES_PER_PARTITION = 48 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    path = f"{data_dir}/documents.parquet"
    docs = spark.read.parquet(path)
    tune_shuffle_partitions(
        spark, SharedPath(spark, path).size(), TEXT_BYTES_PER_PARTITION
    )
    return docs


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of the corpus: ``doc_id``, ``quality`` and ``toxic``."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether CRC-32 of the string ``doc_id`` mod ``num_folds`` is ``fold``; false if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def row_key(*extra_cols: str) -> Column:
    """Build a compact ``row_key`` that distinguishes rows with duplicate or null ids by content.

    Spark treats null struct fields as equal in joins, so joining on this key drops no rows.
    """
    content_hash = F.xxhash64(text_or_empty(), *extra_cols)
    return F.struct("doc_id", content_hash.alias("content")).alias("row_key")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def checkpoint(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared scratch directory and clean up its upstream shuffle files.

    Downstream stages read the written table, so they don't need those files and are unaffected by
    executor loss.
    """
    with releasing_shuffles(rows.sparkSession):
        return materialise(rows)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each write in this context completes."""
    conf = spark.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def replicate_documents(
    docs: DataFrame, key: Column, decisions: DataFrame, copies_agg: Column
) -> DataFrame:
    """Replicate or drop each document to match the ``copies_agg`` aggregate of its ``decisions``.

    ``decisions`` must have one row per row of ``docs``, with ``key`` as its ``row_key``. Only keys
    whose row count changes are joined to the documents.
    """
    key_col = unique_column_name(docs, "row_key")
    change_col = unique_column_name(docs, "change")
    counts = F.struct(
        F.count("*").alias("present"), copies_agg.cast("int").alias("wanted")
    )
    current_count = F.col(change_col)["present"]
    target_count = F.col(change_col)["wanted"]
    counts_df = decisions.groupBy(F.col("row_key").alias(key_col)).agg(
        counts.alias(change_col)
    )
    changes = LookupTable(counts_df.filter(current_count != target_count), key_col)

    joined_df = changes.join(docs.withColumn(key_col, key), "left")
    base_df = joined_df.filter(F.coalesce(current_count, F.lit(1)) == 1)
    needs_dedup = (current_count > 1) & (target_count > 0)
    if not changes.rows.filter(needs_dedup).isEmpty():
        base_df = base_df.union(joined_df.filter(needs_dedup).dropDuplicates([key_col]))
    explode_copies = F.explode(
        F.array_repeat(F.lit(0), F.coalesce(target_count, F.lit(1)))
    )
    return base_df.withColumn(change_col, explode_copies).drop(key_col, change_col)
