"""Utilities for running NumPy code over a DataFrame in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from holdfast.llm.corpus import unique_column_name, text_or_empty

# Keep slices small: intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 2**20
# Each text batch is copied several times off-heap on its way to the Python worker.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * SLICE_BYTES
STRIPE_LENGTH = 4096
# Maximum number of partial sums merged per stripe (vector segment) in one reduce group.
FAN_IN = 1024


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries, roughly every ``SLICE_BYTES`` of a non-null column."""
    slice_ids = (
        np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
        // SLICE_BYTES
    )
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
    ):
        yield batch.slice(start, stop - start)


def map_texts(
    rows: DataFrame,
    map_fn: Callable[[list[bytes]], Sequence],
    columns: str,
    keep_text: bool = False,
) -> DataFrame:
    """Replace ``text`` with the ``columns`` (a DDL schema) computed by ``map_fn``.

    ``map_fn`` takes a list of UTF-8 encoded texts and returns one sequence per output column. Other
    columns of ``rows`` pass through unless an output column has the same name. Sets the session's
    Arrow batch size limit to ``BATCH_BYTES`` if it is not already configured.
    """
    _limit_batch_bytes(rows)
    new_fields = StructType.fromDDL(columns)
    arrow_types = [to_arrow_type(field.dataType) for field in new_fields]
    df = rows.select(
        "*", text_or_empty().cast("binary").alias(unique_column_name(rows, "utf8"))
    )
    df = df.drop(*new_fields.names) if keep_text else df.drop(*new_fields.names, "text")
    # Use positional column names, since not all names are preserved when passed to the worker.
    positional_names = [f"_{i}" for i in range(len(df.columns) - 1)]
    renamed_df = df.toDF(*positional_names, "text")
    schema = StructType([*renamed_df.schema[:-1], *new_fields])
    output_names = schema.names

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slices(batch, "text"):
                outputs = zip(
                    map_fn(batch_slice["text"].to_pylist()), arrow_types, strict=True
                )
                arrays = [
                    pa.array(values, arrow_type) for values, arrow_type in outputs
                ]
                yield pa.record_batch(
                    [*batch_slice.columns[:-1], *arrays], names=output_names
                )

    return renamed_df.mapInArrow(map_partition, schema).toDF(
        *df.columns[:-1], *new_fields.names
    )


def map_text_slices(
    rows: DataFrame,
    partition_fn: Callable[[Iterator[list[bytes]]], Iterator[pa.RecordBatch]],
    columns: str,
) -> DataFrame:
    """Apply ``partition_fn`` to each partition's text slices. It may emit any number of rows."""
    _limit_batch_bytes(rows)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_slices = (
            batch_slice for batch in batches for batch_slice in slices(batch, "text")
        )
        return partition_fn(
            batch_slice["text"].to_pylist() for batch_slice in batch_slices
        )

    return rows.select(text_or_empty().cast("binary").alias("text")).mapInArrow(
        map_partition, columns
    )


def _limit_batch_bytes(rows: DataFrame) -> None:
    conf = rows.sparkSession.conf
    conf.set(BATCH_BYTES_SETTING, conf.get(BATCH_BYTES_SETTING, str(BATCH_BYTES)))


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array from one or more NumPy arrays, without boxing each value."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


def sum_vectors(
    rows: DataFrame, vector_fn: Callable[[pa.RecordBatch], np.ndarray], length: int
) -> np.ndarray:
    """Apply ``vector_fn`` to each batch and return the element-wise sum of the results.

    Each partition computes a partial sum and splits it into fixed-length stripes. A streaming tree
    aggregation merges them, so the driver collects one vector regardless of the partition count.
    """
    schema = "sender long, start long, numbers binary"

    def serialize_stripes(
        sums: dict[tuple[int, int], np.ndarray],
    ) -> Iterator[pa.RecordBatch]:
        if sums:
            senders, starts = map(list, zip(*sums, strict=True))
            buffers = [stripe.tobytes() for stripe in sums.values()]
            yield pa.record_batch(
                {"sender": senders, "start": starts, "numbers": buffers}
            )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(vector_fn, batches), np.zeros(length))
        stripes = {
            i: total[i : i + STRIPE_LENGTH] for i in range(0, length, STRIPE_LENGTH)
        }
        return serialize_stripes(
            {(0, i): stripe for i, stripe in stripes.items() if stripe.any()}
        )

    def sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for sender, start, buffer in zip(*batch.to_pydict().values(), strict=True):
                sums[sender, start] = sums.get((sender, start), 0) + np.frombuffer(
                    buffer
                )
        return serialize_stripes(sums)

    def reduce_level(sums_df: DataFrame) -> DataFrame:
        grouped_df = sums_df.withColumn("sender", F.floor(F.col("sender") / FAN_IN))
        return grouped_df.repartition("sender", "start").mapInArrow(sum_stripes, schema)

    partial_df = rows.mapInArrow(sum_partition, schema).withColumn(
        "sender", F.spark_partition_id()
    )
    sums_df, merged_partitions = reduce_level(partial_df), FAN_IN
    while merged_partitions < rows.rdd.getNumPartitions():
        sums_df, merged_partitions = reduce_level(sums_df), merged_partitions * FAN_IN
    result = np.zeros(length)
    for _, start, buffer in sums_df.collect():
        result[start : start + STRIPE_LENGTH] += np.frombuffer(buffer)
    return result
