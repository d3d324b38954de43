"""Test word hashing, batch slicing, vector sums and salted aggregations against references."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from holdfast.llm import batches
from holdfast.llm.calibration import IsotonicCurve
from holdfast.llm.groups import with_group_totals, with_preceding_total
from holdfast.llm.words import HashedWords
from tests.support import collect_rows


@given(st.lists(st.text("aAb \t\n\v\x00é ", max_size=40), min_size=1, max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    encoded = [text.encode() for text in texts]
    words = HashedWords(encoded, lower=True)
    expected_words = [text.lower().split() for text in encoded]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected_words]
    pairs = set(zip(sum(expected_words, []), words.hashes.tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})


def test_slices_preserve_rows_and_order(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    texts = [b"", b"1234", b"x" * 50, b"", b"123456", b"123456"]
    chunks = [
        chunk["t"].to_pylist()
        for chunk in batches.slices(pa.record_batch({"t": texts}), "t")
    ]
    assert sum(chunks, []) == texts and len(chunks) == 3


def test_sums_vectors_across_partitions_and_chunks(spark, monkeypatch):
    monkeypatch.setattr(batches, "FAN_IN", 2)
    length = 2 * batches.STRIPE_LENGTH + 5
    total = batches.sum_vectors(
        spark.range(3 * length, numPartitions=5),
        lambda batch: np.bincount(batch["id"].to_numpy() % length, minlength=length),
        length,
    )
    assert total.tolist() == [3] * length


def test_salted_totals_match_window_functions_and_avoid_skew(spark, spark_setting):
    spark_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    key = F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id") % 50)
    df = spark.range(4000).withColumns({"key": key, "rank": F.xxhash64("id")})
    window = Window.partitionBy("key")

    totals_df = with_group_totals(df, "key", "id", top=(F.max, F.col("id")))
    assert collect_rows(totals_df, "id", "top") == collect_rows(
        df.select("id", F.max("id").over(window))
    )
    running_df = with_preceding_total(df, "key", ["rank"], F.col("id"), "before")
    expected_total = F.sum("id").over(window.orderBy("rank")) - F.col("id")
    assert collect_rows(running_df, "id", "before") == collect_rows(
        df.select("id", expected_total)
    )
    for result_df in (totals_df, running_df):
        assert (
            max(
                collect_rows(result_df.groupBy(F.spark_partition_id()).count(), "count")
            )[0]
            < 800
        )


def test_isotonic_curve_pools_adjacent_violators():
    curve = IsotonicCurve.fit([(0, 0, 4), (1, 3, 4), (2, 1, 4), (3, 4, 4)])
    assert curve(np.array([-1, 0.5, 1, 2, 9])).tolist() == [0, 0.25, 0.5, 0.5, 1]
