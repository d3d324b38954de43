"""Count the tokens exclusive to each set without shuffling one row per token.

Nearly every shingle in a corpus occurs once, so grouping by token would gain little from map-side
aggregation. Instead, each token is reduced to a bucket and a 32-bit tag, and a task packs its tags
for each bucket into one row. Tokens that collide count as one, which can only cause an undercount.

There is one bucket per ``BUCKET_TOKENS`` tokens. Tokens are deduplicated before the shuffle, so
even a token present in every set adds only one entry to its bucket per ``BUFFER_TOKENS`` read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import map_text_slices
from holdfast.session import get_shuffle_partitions

BUCKET_TOKENS = BUFFER_TOKENS = 2**20
# Minimum buckets per shuffle task; fewer would be distributed unevenly across partitions.
BUCKETS_PER_TASK = 4
# Fixed buffer overhead per set, measured in tokens.
SET_OVERHEAD = 8
# Sentinel owner for a token that occurs in multiple sets.
SHARED = 0
ENTRY_DTYPE = np.dtype([("tag", "<u4"), ("owner", "<i8")])

OwnedTokens = tuple[int, np.ndarray]


def count_own_tokens(
    docs: DataFrame,
    sets_of: Callable[[list[bytes]], Iterable[OwnedTokens]],
    all_tokens: int,
) -> DataFrame:
    """Return each ``owner`` with ``own``, a lower bound on its number of exclusive tokens.

    ``sets_of`` returns each text's owner and 64-bit tokens. Several texts may share an owner, and
    owners with a bound of 0 are omitted. ``all_tokens`` is the approximate total token count.
    """
    buckets = max(
        all_tokens // BUCKET_TOKENS,
        BUCKETS_PER_TASK * get_shuffle_partitions(docs.sparkSession),
    )

    def pack_partition(text_batches: Iterator[list[bytes]]) -> Iterator[pa.RecordBatch]:
        for token_sets in _iter_buffers(
            chain.from_iterable(map(sets_of, text_batches))
        ):
            yield _pack_buckets(token_sets, buckets)

    packed = map_text_slices(docs, pack_partition, "bucket long, entries binary")
    counts = packed.groupBy("bucket").applyInArrow(
        _count_exclusive_tokens, "owner long, own long"
    )
    return counts.groupBy("owner").agg(F.sum("own").alias("own"))


def _iter_buffers(token_sets: Iterable[OwnedTokens]) -> Iterator[list[OwnedTokens]]:
    buffer, buffer_size = [], 0
    for owner, tokens in token_sets:
        buffer.append((owner, tokens))
        buffer_size += len(tokens) + SET_OVERHEAD
        if buffer_size >= BUFFER_TOKENS:
            yield buffer
            buffer, buffer_size = [], 0
    if buffer:
        yield buffer


def _pack_buckets(token_sets: list[OwnedTokens], buckets: int) -> pa.RecordBatch:
    """Pack the tokens into one row per non-empty bucket."""
    owner_ids, token_arrays = zip(*token_sets, strict=True)
    tokens = np.concatenate(token_arrays)
    owners = np.repeat(owner_ids, list(map(len, token_arrays)))
    keys, owners = _find_exclusive_owners(
        ((tokens >> 32) % buckets) << 32 | (tokens & 0xFFFFFFFF), owners
    )
    entries = np.empty(len(keys), ENTRY_DTYPE)
    entries["tag"], entries["owner"] = keys, owners
    starts = np.flatnonzero(np.diff(keys >> 32, prepend=-1))
    offsets = (np.append(starts, len(keys)) * ENTRY_DTYPE.itemsize).astype(np.int32)
    arrow_buffers = [None, pa.py_buffer(offsets), pa.py_buffer(entries.tobytes())]
    packed_entries = pa.Array.from_buffers(pa.binary(), len(starts), arrow_buffers)
    return pa.record_batch({"bucket": keys[starts] >> 32, "entries": packed_entries})


def _count_exclusive_tokens(bucket: pa.Table) -> pa.Table:
    entries = np.frombuffer(b"".join(bucket["entries"].to_pylist()), ENTRY_DTYPE)
    _, owners = _find_exclusive_owners(
        entries["tag"].astype(np.int64), entries["owner"]
    )
    owners, counts = np.unique(owners[owners != SHARED], return_counts=True)
    return pa.table({"owner": owners, "own": counts})


def _find_exclusive_owners(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate non-negative keys, returning each with its sole owner or ``SHARED``."""
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order]
    is_first = np.diff(keys, prepend=-1) != 0
    key_owners = owners[is_first]
    group_ids = np.cumsum(is_first) - 1
    key_owners[group_ids[owners != key_owners[group_ids]]] = SHARED
    return keys[is_first], key_owners
