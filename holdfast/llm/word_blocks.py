"""Exchange per-word values between *blocks* of texts and *shards* of the vocabulary.

All data sent from a block to a shard, or back, is one *message*: a row of packed arrays. Blocks and
shards are bounded in size, so their number grows with the corpus. They are processed in a few
sequential batches (*waves*), and a wave's messages and shuffle files are deleted when it completes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.llm.batches import sum_vectors
from holdfast.llm.corpus import releasing_shuffles
from holdfast.session import scratch_folder, create_small_df
from holdfast.sources.files import SharedPath

BLOCK_TOKENS = 2**22
# Odd to avoid skew, since block ids from different partitions are a power of two apart.
WAVES = 5
MESSAGE_SCHEMA = "block long, shard long, words binary, numbers binary"
# Sentinel wave for vectors that only need to be summed.
_TOTAL_ADDRESS = -1
# Packed hashes and floats don't repeat or compress, and are never used in filters.
_RAW_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}


@dataclass(frozen=True)
class BlockLayout:
    """Partitioning into blocks of 2 ** ``block_bits`` consecutive texts and hash-range shards."""

    block_bits: int
    shards: int
    waves: int

    @classmethod
    def fitting(cls, n_tokens: int, n_texts: int) -> BlockLayout:
        texts_per_block = max(BLOCK_TOKENS * max(n_texts, 1) // max(n_tokens, 1), 1)
        n_shards = 1 + 2 * n_tokens // BLOCK_TOKENS
        return cls(
            texts_per_block.bit_length() - 1,
            n_shards,
            WAVES if n_shards >= WAVES else 1,
        )

    def place(self, texts: DataFrame) -> DataFrame:
        """Add ``block`` and ``wave`` columns derived from ``row_number``."""
        block = F.shiftright("row_number", self.block_bits)
        return texts.withColumns(
            {"block": block, "wave": (block % self.waves).cast("int")}
        )

    def place_words(self, rows: DataFrame) -> DataFrame:
        """Add ``shard`` and ``wave`` columns derived from ``word``, matching :meth:`to_shards`."""
        shard = F.shiftright((F.shiftright("word", 32) + 2**31) * self.shards, 32)
        return rows.withColumns(
            {"shard": shard, "wave": (shard % self.waves).cast("int")}
        )

    def to_shards(
        self, block: int, words: np.ndarray, numbers: np.ndarray
    ) -> list[dict]:
        """Split a block's sorted ``words`` and their ``numbers`` rows into per-shard messages."""
        shard_ids = ((words >> 32) + 2**31) * self.shards >> 32
        shards, starts = np.unique(shard_ids, return_index=True)
        return [
            self.for_shard(shard, words[start:stop], numbers[start:stop])
            | {"block": block}
            for shard, (start, stop) in zip(
                shards.tolist(), pairwise([*starts, len(words)])
            )
        ]

    def for_shard(self, shard: int, words: np.ndarray, numbers: np.ndarray) -> dict:
        payload = {
            "words": words.tobytes(),
            "numbers": numbers.astype(np.float32).tobytes(),
        }
        return {"shard": shard, "wave": shard % self.waves, **payload}

    def answers(
        self, requests: pa.Table, indices: np.ndarray, numbers: np.ndarray
    ) -> list[dict]:
        """Build one response per request, containing the rows of ``numbers`` for its words.

        ``indices`` holds the row index of each requested word, in :func:`unpack_messages` order.
        """
        responses, offset = [], 0
        for message in _to_sorted_messages(requests):
            row_indices = indices[offset : offset + len(message.pop("words")) // 8]
            offset += len(row_indices)
            values = numbers.take(row_indices, axis=0).astype(np.float32, copy=False)
            wave = message["block"] % self.waves
            responses.append(message | {"numbers": values.tobytes(), "wave": wave})
        return responses

    def exchange(
        self,
        key: str,
        rows: DataFrame,
        messages: MessageStore,
        handler: Callable[[pa.Table, pa.Table], list[dict]],
        columns: str = MESSAGE_SCHEMA,
    ) -> MessageStore:
        """Cogroup ``rows`` and ``messages`` by block or shard and apply ``handler`` to each group.

        Results are returned in a new store. Input messages are deleted as each wave completes.
        """
        output_store = MessageStore(rows.sparkSession, columns)
        schema = to_arrow_schema(output_store.schema)

        def apply_handler(group_rows: pa.Table, group_messages: pa.Table) -> pa.Table:
            return pa.Table.from_pylist(handler(group_rows, group_messages), schema)

        for wave in range(self.waves):
            in_wave = F.col("wave") == wave
            left, right = (
                df.where(in_wave).groupBy(key) for df in (rows, messages.read())
            )
            output_store.add(
                left.cogroup(right).applyInArrow(apply_handler, output_store.schema)
            )
            messages.release(wave)
        return output_store


class MessageStore:
    """Messages stored in a new scratch folder, partitioned by the ``wave`` that reads them."""

    def __init__(self, spark: SparkSession, columns: str = MESSAGE_SCHEMA) -> None:
        self.schema = StructType.fromDDL(f"{columns}, wave int")
        self._spark = spark
        self._folder = scratch_folder(spark, "parcels")

    def add(self, rows: DataFrame) -> None:
        with releasing_shuffles(self._spark):
            rows.write.options(**_RAW_PARQUET_OPTIONS).parquet(
                self._folder, mode="append", partitionBy="wave"
            )

    def read(self) -> DataFrame:
        if not SharedPath(self._spark, self._folder).exists():
            return create_small_df(self._spark, [], self.schema.toDDL())
        return self._spark.read.schema(self.schema).parquet(self._folder)

    def release(self, wave: int) -> None:
        SharedPath(self._spark, f"{self._folder}/wave={wave:d}").remove()

    def take_total(self, length: int) -> np.ndarray:
        """Return the sum of the :func:`make_total_message` vectors and delete those messages."""

        def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
            return sum(map(np.frombuffer, batch["numbers"].to_pylist()))

        vectors = self.read().where(F.col("wave") == _TOTAL_ADDRESS).select("numbers")
        total = sum_vectors(vectors, sum_batch, length)
        self.release(_TOTAL_ADDRESS)
        return total


def make_total_message(vector: np.ndarray) -> dict:
    """Build a message whose vector is summed by :meth:`MessageStore.take_total`."""
    return {"numbers": vector.astype(np.float64).tobytes(), "wave": _TOTAL_ADDRESS}


def unpack_messages(messages: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode messages into word hashes and value rows. Responses follow the block's word order."""
    sorted_messages = _to_sorted_messages(messages)
    words, values = (
        b"".join(msg[name] for msg in sorted_messages) for name in ("words", "numbers")
    )
    return np.frombuffer(words, np.int64), np.frombuffer(values, np.float32).reshape(
        -1, width
    )


def lookup_word_values(
    keys: np.ndarray, words: np.ndarray, numbers: np.ndarray
) -> np.ndarray:
    """Look up each key in sorted ``words`` and return its ``numbers`` row, or zeros if missing."""
    indices = np.searchsorted(words, keys)
    indices[np.append(words, 0)[indices] != keys] = len(words)
    return np.pad(numbers, ((0, 1), (0, 0))).take(indices, axis=0)


def _to_sorted_messages(table: pa.Table) -> list[dict]:
    """Return messages sorted by shard and block, without copying their packed arrays."""
    keys = table.select(["shard", "block"])
    messages = keys.to_pylist()
    for name in ("words", "numbers"):
        for message, payload in zip(messages, table[name], strict=True):
            message[name] = payload.as_buffer() if payload.is_valid else b""
    order = pc.sort_indices(keys, [("shard", "ascending"), ("block", "ascending")])
    return [messages[i] for i in order.to_pylist()]
