"""Byte-level byte-pair encoding (BPE) and decoding with a pretrained vocabulary.

Text is split into pre-tokens, which are encoded in two stages. A vectorized minimal perfect hash
lookup finds those already in the vocabulary. The rest go through BPE merges, lowest rank first,
using a heap over a linked list so that even a very long pre-token takes O(n log n).
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import map_texts
from holdfast.llm.words import mix64, span_hashes

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# Approximate memory limit for each task's cache of encoded pre-tokens.
MEMO_BYTES = 96 * 2**20
CACHE_ENTRY_BYTES = 150
SEEDS_PER_TRY = 16


class PerfectHash:
    """Minimal perfect hash from n byte strings to 0..n-1, built with hash-and-displace.

    Keys are hashed into n buckets. In descending order of size, each bucket is assigned the first
    seed that maps all its keys to free slots (Belazzougui, Botelho and Dietzfelbinger 2009).
    Single-key buckets take the remaining slots and encode the slot index as a negative seed.
    """

    def __init__(self, keys: Sequence[bytes]) -> None:
        hashes, self.size = self._hashes(keys), len(keys)
        if len(np.unique(hashes)) < self.size:
            raise ValueError("the keys must differ")
        buckets = (hashes % self.size).astype(np.int64)
        sizes = np.bincount(buckets, minlength=self.size)
        hashes_by_bucket = hashes[np.argsort(buckets)]
        ends = np.cumsum(sizes)
        self.seeds = np.zeros(self.size, dtype=np.int32)
        free_slots = set(range(self.size))
        for bucket in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
            bucket_hashes = hashes_by_bucket[
                ends[bucket] - sizes[bucket] : ends[bucket]
            ]
            for seed, slots in enumerate(self._placements(bucket_hashes)):
                if len(free_slots.intersection(slots)) == len(slots):
                    self.seeds[bucket] = seed
                    free_slots.difference_update(slots)
                    break
        self.seeds[sizes == 1] = ~np.array(sorted(free_slots), dtype=np.int32)

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return each key's slot. Unknown keys get arbitrary slots, so check the stored key."""
        hashes = self._hashes(keys)
        seeds = self.seeds[hashes % self.size]
        return np.where(seeds < 0, ~seeds, self._displace(hashes, seeds))

    def _placements(self, hashes: np.ndarray) -> Iterator[list[int]]:
        """Yield the candidate slots of ``hashes`` for each successive seed, starting at 0."""
        for first_seed in count(0, SEEDS_PER_TRY):
            seeds = np.arange(first_seed, first_seed + SEEDS_PER_TRY)
            yield from self._displace(hashes, seeds[:, None]).tolist()

    def _displace(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (mix64(hashes + seeds.astype(np.uint64)) % self.size).astype(np.int64)

    @staticmethod
    def _hashes(keys: Sequence[bytes]) -> np.ndarray:
        lengths = np.fromiter(map(len, keys), np.int64, len(keys))
        return span_hashes(b"".join(keys), np.cumsum(lengths) - lengths, lengths)


def merge_bytes(piece: bytes, get_rank: Callable[[bytes], int | None]) -> list[int]:
    """Encode a pre-token by merging adjacent pairs, lowest rank first and leftmost on ties."""
    size = len(piece)
    # Linked list: the part at i ends at ends[i] (0 once merged away) and follows the one at prev[i].
    ends = list(range(1, size + 1))
    prev = list(range(-1, size - 1))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if not 0 < middle < end or ends[middle] != end:
            continue
        ends[start], ends[middle] = end, 0
        if start and (rank := get_rank(piece[prev[start] : end])) is not None:
            heappush(heap, (rank, prev[start], end))
        if end < size:
            prev[end] = start
            if (rank := get_rank(piece[start : ends[end]])) is not None:
                heappush(heap, (rank, start, ends[end]))
    return [get_rank(piece[start:end]) for start, end in enumerate(ends) if end]


class Tokenizer:
    """Byte-level BPE tokenizer defined by a token-to-rank map and a pre-tokenization regex."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary has a token for each of the 256 bytes"
            )
        self.ranks = ranks
        self.pattern = regex.compile(pattern)
        tokens = list(ranks)
        self._table = PerfectHash(tokens)
        self._slot_tokens = [tokens[i] for i in np.argsort(self._table.slots(tokens))]
        self._slot_ids = [ranks[token] for token in self._slot_tokens]
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._id_tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._memo: dict[str, bytes] = {}
        self._memo_bytes = 0

    @classmethod
    def from_file(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        """Load a file with one base64 token and rank per line, by default from ``TOKENIZER_DIR``.

        The file only needs to exist on the submitting machine.
        """
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS), "rb"
        ) as file:
            entries = [line.split() for line in file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each text as token ids. Special tokens are treated as ordinary text."""
        if self._memo_bytes > MEMO_BYTES:
            self._memo, self._memo_bytes = {}, 0
        pretokenized = [self.pattern.findall(text, concurrent=False) for text in texts]
        self._resolve(list(set().union(*pretokenized).difference(self._memo)))
        packed = [
            b"".join(map(self._memo.__getitem__, pieces)) for pieces in pretokenized
        ]
        ids = np.frombuffer(b"".join(packed), np.int32)
        offsets = np.cumsum([0, *map(len, packed)]) // ids.itemsize
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each id list to bytes, or null if it is null or contains a null or unknown id."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._id_tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._id_tokens)))
        )
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    def _resolve(self, pieces: list[str]) -> None:
        """Encode uncached pre-tokens and cache their packed token ids."""
        encoded = [piece.encode() for piece in pieces]
        get_rank = self.ranks.get
        slots = self._table.slots(encoded).tolist()
        for piece, piece_bytes, slot in zip(pieces, encoded, slots, strict=True):
            in_vocab = self._slot_tokens[slot] == piece_bytes
            ids = (
                [self._slot_ids[slot]]
                if in_vocab
                else merge_bytes(piece_bytes, get_rank)
            )
            self._memo[piece] = array("i", ids).tobytes()
        self._memo_bytes += CACHE_ENTRY_BYTES * len(pieces) + 3 * sum(map(len, encoded))


def encode(
    docs: DataFrame, tokenizer: Tokenizer, decode_again: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` per row, in one pass without a shuffle.

    ``decode_again`` adds the round-tripped bytes as ``decoded``. Null or empty text produces no
    tokens, and invalid UTF-8 is encoded as the replacement character.
    """

    def encode_batch(texts: list[bytes]) -> list[pa.Array]:
        ids = tokenizer.encode([text.decode(errors="replace") for text in texts])
        return [
            ids,
            ids.value_lengths(),
            *([tokenizer.decode(ids)] if decode_again else []),
        ]

    schema = "token_ids array<int>, n_tokens long" + (
        ", decoded binary" if decode_again else ""
    )
    return map_texts(docs.select("doc_id", "text"), encode_batch, schema)


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace ``decoded`` by decoding ``token_ids``; null if any id is null or unknown."""
    decode_udf = F.arrow_udf(lambda ids: tokenizer.decode(ids), "binary")
    return df.withColumn("decoded", decode_udf("token_ids"))
