"""Test each corpus pipeline stage against the output of the previous stage."""

from collections import Counter
from functools import partial
from hashlib import sha256

import corpus_pipeline
from holdfast.llm.corpus import read_documents
from holdfast.llm.mixing import MixtureConfig
from tests.llm.corpora import assert_columns_pass_through, read_corpus_rows
from tests.llm.test_jaccard_join import brute_force_jaccard
from tests.support import collect_rows


def test_each_stage_produces_expected_output(spark, corpus, monkeypatch):
    def spy_stage(stage, spark, docs_df, corpus_dir):
        stage_inputs.append(
            assert_columns_pass_through(docs_df, read_documents(spark, corpus_dir))
        )
        return stage(spark, docs_df, corpus_dir)

    stage_inputs = []
    stages = [
        (name, partial(spy_stage, stage)) for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    encoded_df = corpus_pipeline.run(spark, corpus)
    _, filtered, exact_deduped, near_deduped, mixed = stage_inputs

    passed_ids = {row[0] for row in filtered}
    labels = [
        (doc_id, label)
        for doc_id, label in read_corpus_rows(corpus, "labels")
        if (doc_id or 0) >= 100
    ]
    assert sum(
        (doc_id in passed_ids) == label for doc_id, label in labels
    ) >= 0.95 * len(labels)
    assert sorted(text or "" for _, text, _ in exact_deduped) == sorted(
        {t or "" for _, t, _ in filtered}
    )
    canonical_rows = [
        row
        for row, (doc_id, _, canonical_id, _) in zip(
            exact_deduped, brute_force_jaccard(exact_deduped)
        )
        if doc_id == canonical_id
    ]
    assert Counter(near_deduped) == Counter(canonical_rows) and len(near_deduped) < len(
        exact_deduped
    ) < len(filtered)
    # The only oversized source is a single book, so mixing only upsamples documents here.
    assert (
        set(mixed) == set(near_deduped)
        and max(Counter(mixed).values()) == MixtureConfig().max_epochs
    )
    digests = [
        (doc_id, sha256((text or "").encode()).hexdigest()) for doc_id, text, _ in mixed
    ]
    assert Counter(collect_rows(encoded_df, "doc_id", "decoded_sha256")) == Counter(
        digests
    )


def test_empty_corpus_passes_through_all_stages(spark, empty_corpus):
    result_df = corpus_pipeline.run(spark, empty_corpus)
    assert (
        result_df.columns[:2] == ["doc_id", "token_ids"]
        and collect_rows(result_df) == []
    )
