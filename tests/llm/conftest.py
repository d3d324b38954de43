"""Shared corpus fixtures."""

import pytest

from holdfast.session import create_small_df
from tests.llm.corpora import create_docs_df, make_edge_case_rows, read_corpus_rows


def write_corpus(spark, corpus_dir, rows, labels):
    create_docs_df(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    create_small_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="session")
def corpus_rows(small):
    """Return edge-case rows plus the smallest generated corpus, its IDs offset to avoid overlap."""
    return make_edge_case_rows() + [
        (doc_id + 100, *rest) for doc_id, *rest in read_corpus_rows(small)
    ]


@pytest.fixture(scope="session")
def corpus(spark, small, corpus_rows, tmp_path_factory):
    """Write ``corpus_rows`` and their labels, including null, duplicate and orphaned labels."""
    labels = [
        (doc_id + 100, quality) for doc_id, quality in read_corpus_rows(small, "labels")
    ]
    labels += [(None, 1), (6, None), (9, 1), (9, 1), (11, 1), (7, 0), (99, 0)]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), corpus_rows, labels)


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty_corpus"), [], [])
