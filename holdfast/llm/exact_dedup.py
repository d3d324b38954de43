"""Exact deduplication using content-defined chunking.

Each text is split at content-defined boundaries, and each chunk is identified by a prefix of its
SHA-256. One pass compares the bytes of chunks that share an id, and ids are lengthened if any
collide. With collision-free ids, two texts are equal if and only if their recipes (ordered lists of
chunk ids) are equal. A recipe is about 1% of the size of its text. Text bytes are shuffled once, in
size-bounded chunks, and duplicate chunks are removed map-side before the shuffle.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass, replace
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import map_texts
from holdfast.llm.corpus import checkpoint, row_key, replicate_documents
from holdfast.llm.groups import with_group_totals
from holdfast.llm.words import GOLDEN_RATIO_64, sliding_uint64

WINDOW_BYTES = 8
DIGEST_BYTES = 32


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk size limits and id length. About one offset in ``spacing`` is a candidate boundary."""

    min_bytes: int = 256
    spacing: int = 1024
    max_bytes: int = 8192
    id_bytes: int = 12

    def __post_init__(self) -> None:
        if not WINDOW_BYTES <= self.min_bytes <= self.max_bytes:
            raise ValueError(f"need {WINDOW_BYTES} <= min_bytes <= max_bytes")

    def split(self, texts: list[bytes]) -> list[list[bytes]]:
        """Chunk each text. A boundary depends on the preceding eight bytes, not on its offset."""
        data = b"".join(texts)
        is_boundary = sliding_uint64(data) * GOLDEN_RATIO_64 < 2**64 // self.spacing
        boundaries = [
            *(np.flatnonzero(is_boundary) + WINDOW_BYTES).tolist(),
            len(data) + self.max_bytes,
        ]
        chunked, start = [], 0
        for text in texts:
            chunks, text_end = [], start + len(text)
            while start < text_end:
                next_boundary = boundaries[
                    bisect_left(boundaries, start + self.min_bytes)
                ]
                chunk_end = min(next_boundary, start + self.max_bytes, text_end)
                chunks.append(data[start:chunk_end])
                start = chunk_end
            chunked.append(chunks)
        return chunked

    def identify(self, chunk: bytes) -> bytes:
        return sha256(chunk).digest()[: self.id_bytes]


def distinct_chunks(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the distinct chunks in the corpus as ``chunk_id`` and ``chunk``."""

    def chunk_texts(texts: list[bytes]) -> list[list]:
        chunked = config.split(texts)
        return [
            [
                [(config.identify(chunk), chunk) for chunk in chunks]
                for chunks in chunked
            ]
        ]

    schema = "chunks array<struct<chunk_id: binary, chunk: binary>>"
    return (
        map_texts(docs.select("text"), chunk_texts, schema)
        .select(F.inline("chunks"))
        .distinct()
    )


def resolve_chunk_id_collisions(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> ChunkingConfig:
    """Return a config whose chunk ids are long enough to be collision-free in this corpus."""
    id_counts_df = distinct_chunks(docs, config).groupBy("chunk_id").count()
    if checkpoint(id_counts_df.filter(F.col("count") > 1)).isEmpty():
        return config
    if config.id_bytes >= DIGEST_BYTES:
        raise ValueError("two different chunks have the same SHA-256")
    return resolve_chunk_id_collisions(
        docs, replace(config, id_bytes=2 * config.id_bytes)
    )


def build_chunk_recipes(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Compute each row's ``recipe`` (its concatenated chunk ids) and ``text_sha256``."""

    def fingerprint_texts(texts: list[bytes]) -> list[list]:
        recipes = [
            b"".join(map(config.identify, chunks)) for chunks in config.split(texts)
        ]
        return [recipes, [sha256(text).hexdigest() for text in texts]]

    keyed_df = docs.select("doc_id", row_key(), "text")
    return map_texts(keyed_df, fingerprint_texts, "recipe binary, text_sha256 string")


def find_exact_duplicates(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return ``keep_id`` (max id among identical texts), ``group_size`` and ``kept`` per row.

    Null and empty texts form one group. Duplicate rows are all counted and get the same ``kept``
    flag. A row with a null id is kept only if every row with the same text has a null id.
    """
    recipes_df = build_chunk_recipes(docs, resolve_chunk_id_collisions(docs, config))
    numbered_df = checkpoint(
        recipes_df.withColumn("row_number", F.monotonically_increasing_id())
    )
    aggregations = {
        "keep_id": (F.max, F.col("doc_id")),
        "group_size": (F.sum, F.lit(1)),
    }
    grouped_df = with_group_totals(numbered_df, "recipe", "row_number", **aggregations)
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return grouped_df.select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256", "row_key"
    )


def drop_exact_duplicates(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest id per distinct text."""
    return replicate_documents(
        docs, row_key(), find_exact_duplicates(docs, config), F.max("kept")
    )
