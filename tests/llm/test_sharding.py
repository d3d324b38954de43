"""Test rendezvous sharding: the manifest, shard weights and minimal data movement on resharding."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from holdfast.llm.queries import NUM_SHARDS, shard_manifest
from holdfast.llm.sharding import assign_shards, shard_of, write_shards
from tests.llm.corpora import create_docs_df
from tests.support import collect_rows


def test_manifest_lists_every_row_with_contiguous_slots(spark, corpus, corpus_rows):
    manifest = shard_manifest(spark, corpus).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, _ in corpus_rows]
    assert Counter(row[:3] for row in manifest) == Counter(
        (doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded
    )
    slots_by_shard = defaultdict(list)
    for row in manifest:
        slots_by_shard[row.shard].append(row.slot)
        assert row.law == "key" and row.grown_shard in (row.shard, NUM_SHARDS)
    assert set(slots_by_shard) == set(range(NUM_SHARDS))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({(row.doc_id, row.shard) for row in manifest}) == len(dict(encoded))


def test_empty_corpus_has_empty_manifest(spark, empty_corpus):
    assert collect_rows(shard_manifest(spark, empty_corpus)) == []


def test_shard_sizes_match_weights_and_resharding_moves_only_affected_rows(spark):
    layouts = {"now": [1, 2, 5], "grown": [1, 2, 5, 2], "retired": [1, 0, 5]}
    columns = [
        shard_of(F.col("id"), weights).alias(name) for name, weights in layouts.items()
    ]
    rows = collect_rows(spark.range(40_000).select(*columns))
    for i, weights in enumerate(layouts.values()):
        sizes = Counter(row[i] for row in rows)
        fractions = [sizes[shard] / len(rows) for shard in range(len(weights))]
        assert fractions == pytest.approx(
            [weight / sum(weights) for weight in weights], abs=0.01
        )
    assert all(
        after_add in (before, 3) and (after_remove == before) == (before != 1)
        for before, after_add, after_remove in rows
    )


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        shard_of(F.col("id"), weights)


def test_shards_are_written_in_slot_order(spark, corpus_rows, tmp_path):
    docs_df = create_docs_df(spark, corpus_rows)
    weights = [1, 1, 3]
    write_shards(docs_df, weights, str(tmp_path / "shards"))
    written = [
        (shard, doc_id)
        for shard in range(len(weights))
        for file in sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        for doc_id in pq.ParquetFile(file).read(["doc_id"])["doc_id"].to_pylist()
    ]
    manifest = collect_rows(assign_shards(docs_df, weights), "shard", "slot", "doc_id")
    assert written == [(shard, doc_id) for shard, _, doc_id in manifest]
