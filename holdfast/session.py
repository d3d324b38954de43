"""Spark session setup, shared scratch space and helpers for running jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.sources.files import SharedPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Distinguishes an auto-tuned partition count, which later inputs may raise, from a user override.
TUNED_PARTITIONS_KEY = "spark.holdfast.fittedShuffleWidth"
# About 650,000 spells as Parquet, which one task sorts and aggregates in a few hundred MB.
BYTES_PER_PARTITION = 6 * 2**20
# Ids and dates expand to tens of times their compressed size in a sort or hash table. With Spark's
# default input and shuffle partition sizes, each task would need gigabytes of memory.
PARTITION_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 16 * 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 12 * 2**20,
}
# Beyond this, tracking shuffle blocks costs more than letting tasks spill.
MAX_SHUFFLE_PARTITIONS = 200_000

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming state grows with the customer base, so keep it on disk and checkpoint only changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A build generates far more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Item = TypeVar("Item")
Result = TypeVar("Result")

_temp_paths: ContextVar[list[SharedPath] | None] = ContextVar(
    "passing_steps", default=None
)
# Tables are opened concurrently, and a small one must not overwrite a large one's partition count.
_tuning_lock = Lock()


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Cluster size and memory are left to spark-submit."""
    conf = {**SESSION_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("holdfast").config(map=conf)
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    get_conf = spark.conf.get
    return int(
        get_conf(SHUFFLE_PARTITIONS_KEY, None)
        or get_conf("spark.sql.shuffle.partitions")
    )


def tune_shuffle_partitions(
    spark: SparkSession, input_bytes: int, partition_bytes: int | None = None
) -> None:
    """Raise the shuffle partition count so each partition fits a task, unless the user has set it.

    Adaptive query execution coalesces the partitions in stages with less data.
    """
    target = min(
        input_bytes // (partition_bytes or BYTES_PER_PARTITION), MAX_SHUFFLE_PARTITIONS
    )
    if not _has_partition_override(spark) and target > get_shuffle_partitions(spark):
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, target)
        spark.conf.set(TUNED_PARTITIONS_KEY, target)


def tune_partition_sizes(spark: SparkSession, input_bytes: int) -> None:
    """Raise the partition count and cap partition sizes for a large table of narrow rows.

    Has no effect if the user has set the initial shuffle partition count.
    """
    to_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    with _tuning_lock:
        tune_shuffle_partitions(spark, input_bytes)
        if input_bytes > BYTES_PER_PARTITION and not _has_partition_override(spark):
            for key, max_bytes in PARTITION_SIZE_SETTINGS.items():
                spark.conf.set(
                    key, min(to_bytes(spark.conf.get(key, str(max_bytes))), max_bytes)
                )


def _has_partition_override(spark: SparkSession) -> bool:
    return spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) != spark.conf.get(
        TUNED_PARTITIONS_KEY, None
    )


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Name a fresh folder below the shared directory that ``spark.checkpoint.dir`` names.

    Only a single-machine session may leave the setting out; it then gets a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="holdfast-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/holdfast-{purpose}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back.

    This truncates the lineage, survives executor loss and gives the optimiser size statistics.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "step")
    if (temp_paths := _temp_paths.get()) is not None:
        temp_paths.append(SharedPath(spark, path))
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_scratch() -> Iterator[None]:
    """On exit, delete the folders that :func:`materialise` created in this block and thread.

    DataFrames that read them must not outlive the block.
    """
    temp_paths: list[SharedPath] = []
    token = _temp_paths.set(temp_paths)
    try:
        yield
    finally:
        _temp_paths.reset(token)
        for path in temp_paths:
            path.remove()


@contextmanager
def pinned(*frames: DataFrame) -> Iterator[None]:
    """Cache DataFrames for reuse within this context. Lost blocks are recomputed from lineage."""
    uncached = [df for df in frames if not df.is_cached]
    for df in uncached:
        df.persist()
    try:
        yield
    finally:
        for df in reversed(uncached):
            df.unpersist()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a DDL schema and a few local rows, such as a run report."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
