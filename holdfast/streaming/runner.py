"""Write streaming micro-batches to stored tables with exactly-once semantics."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.joins import LookupTable
from holdfast.session import passing_scratch
from holdfast.sources.files import SharedPath
from holdfast.sources.store import TableStore


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming query.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch. Defaults to all available files.
        poll_interval: Processing-time trigger interval, such as '10 minutes', to run until stopped.
            By default the job ends once all available data is processed.
    """

    files_per_batch: int | None = None
    poll_interval: str | None = None


AVAILABLE_NOW = TriggerConfig()

# ID of the empty batch that initialises a stream's tables before any file has arrived.
NO_BATCH = -1


class CheckpointMismatchError(RuntimeError):
    """Raised when a table and checkpoint disagree, so resuming would lose or duplicate rows."""

    def __init__(self, table: str) -> None:
        super().__init__(
            f"{table} was written under a checkpoint that is gone or has been replaced; "
            "restore that checkpoint or use a new target"
        )


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch and the table store it writes to.

    On restart, Spark replays the last unfinished batch with the same batch ID. Every write commits
    ``stamp`` (the batch ID and stream ID) atomically with its rows, making it possible to detect
    that a batch was already applied or that a table belongs to another stream.

    For a streaming aggregation, ``rows`` must be evaluated exactly once, even on replay, because
    evaluation is what updates Spark's state store.
    """

    rows: DataFrame
    stamp: dict[str, int | str]
    store: TableStore

    def is_new_to(self, table: str) -> bool:
        commit = self.store.current(table)
        last_committed = (
            commit.properties if commit else self.stamp | {"batch": NO_BATCH}
        )
        batches_ahead = self.stamp["batch"] - last_committed["batch"]
        if last_committed.get("stream") != self.stamp[
            "stream"
        ] or batches_ahead not in (0, 1):
            raise CheckpointMismatchError(table)
        return commit is None or batches_ahead == 1

    def stored(self, table: str, like: DataFrame) -> DataFrame:
        """Read the table, or return an empty DataFrame with the schema of ``like`` if absent."""
        return (
            self.store.read(table)
            if self.store.current(table)
            else like.filter(F.lit(False))
        )

    def stored_for(self, table: str, key: str, like: DataFrame) -> DataFrame:
        """Like :meth:`stored`, but filtered to the keys present in this batch."""
        if self.store.current(table) is None:
            return self.stored(table, like)
        return self.store.read(table, keep=LookupTable.of_keys(self.rows, key).matching)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so heavily
    repeated rows don't cause skew. Each batch has a single timestamp, which is stable on replay.
    """
    timestamped_df = stream_df.withColumn("_batch", F.current_timestamp())
    is_new = (F.min("_batch") == F.max("_batch")).alias("_is_new")
    return (
        timestamped_df.groupBy(*stream_df.columns)
        .agg(is_new)
        .filter("_is_new")
        .drop("_is_new")
    )


def run_stream(
    stream_df: DataFrame,
    store: TableStore,
    table: str,
    process_batch: Callable[[MicroBatch], None],
    trigger_config: TriggerConfig,
    **state_params: int,
) -> DataFrame:
    """Run ``process_batch``, which must write ``table`` last, on each batch and return that table.

    ``state_params`` are the parameters the stored state depends on and cannot change on restart.
    Scratch space is released at the end of each batch.
    """
    checkpoint_path = f"{store.root}/{table}/checkpoint"

    def read_stream_id() -> str | None:
        metadata_path = SharedPath(store.spark, f"{checkpoint_path}/metadata")
        return (
            json.loads(metadata_path.read_text())["id"]
            if metadata_path.exists()
            else None
        )

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with passing_scratch():
            process_batch(
                MicroBatch(
                    batch_df,
                    {"stream": read_stream_id(), "batch": batch_id, **state_params},
                    store,
                )
            )

    if commit := store.current(table):
        if any(
            commit.properties.get(name) != value for name, value in state_params.items()
        ):
            raise ValueError(
                f"{table} was started with other parameters; use a new target"
            )
        if commit.properties.get("stream", "") != read_stream_id():
            raise CheckpointMismatchError(table)

    writer = stream_df.writeStream.foreachBatch(on_batch).outputMode("update")
    if trigger_config.poll_interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger_config.poll_interval)
    query = writer.option("checkpointLocation", checkpoint_path).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if store.current(table) is None:
        on_batch(store.spark.createDataFrame([], stream_df.schema), NO_BATCH)
    return store.read(table)
