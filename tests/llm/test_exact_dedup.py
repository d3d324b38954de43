"""Tests for chunk-based exact deduplication, checked against grouping by the full text."""

from collections import Counter

import duckdb

from holdfast.llm.exact_dedup import (
    ChunkingConfig,
    drop_exact_duplicates,
    find_exact_duplicates,
    resolve_chunk_id_collisions,
)
from holdfast.llm.queries import EXACT_DUPLICATE_GROUPS_SQL, exact_copy_groups
from tests.llm.corpora import (
    create_docs_df,
    assert_columns_pass_through,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows


def test_duplicate_groups_match_reference_sql(spark, corpus, empty_corpus):
    for corpus_dir in (corpus, empty_corpus):
        with duckdb.connect() as connection:
            connection.sql(
                f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet/*.parquet'"
            )
            expected = connection.sql(EXACT_DUPLICATE_GROUPS_SQL)
            groups_df = exact_copy_groups(spark, corpus_dir)
            assert groups_df.columns == expected.columns
            assert_same_rows(collect_rows(groups_df), expected.fetchall())


def test_chunking_is_lossless_and_stable_after_insertion():
    config = ChunkingConfig()
    text = generate_text(1, 20_000).encode()
    original, empty, shifted, uniform = config.split(
        [text, b"", b"new start " + text, b"z" * 20_000]
    )
    assert (
        b"".join(original) == text
        and empty == []
        and config.split([text]) == [original]
    )
    assert all(
        config.min_bytes <= len(c) <= config.max_bytes
        for c in original[:-1] + uniform[:-1]
    )
    assert len(set(original) - set(shifted)) <= 2 < len(original)


def test_chunk_id_collisions_are_resolved_with_longer_ids(spark):
    docs_df = create_docs_df(spark, [(i, f"text {i % 300}", None) for i in range(600)])
    assert resolve_chunk_id_collisions(docs_df, ChunkingConfig(id_bytes=1)).id_bytes > 1
    groups = collect_rows(
        find_exact_duplicates(docs_df, ChunkingConfig(id_bytes=1)),
        "doc_id",
        "keep_id",
        "group_size",
    )
    assert groups == [(i, i % 300 + 300, 2) for i in range(600)]


def test_texts_with_reordered_chunks_are_not_duplicates(spark):
    rows = [(1, "a" * 8 + "b" * 8, None), (2, "b" * 8 + "a" * 8, None)]
    result_df = find_exact_duplicates(
        create_docs_df(spark, rows), ChunkingConfig(min_bytes=8, max_bytes=8)
    )
    assert collect_rows(result_df, "kept") == [(True,), (True,)]


def test_keeps_one_row_per_distinct_text(spark):
    docs_df = create_docs_df(spark, make_edge_case_rows())
    rows = make_edge_case_rows()
    duplicates = [rows[0], rows[8], rows[9], rows[14]]
    deduplicated = assert_columns_pass_through(drop_exact_duplicates(docs_df), docs_df)
    assert Counter(deduplicated) == Counter(rows) - Counter(duplicates)
