"""Tests for temperature-based source mixing: the exponent solver, token budgets and shuffling."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from holdfast.llm.mixing import (
    MixtureConfig,
    sample_mixture,
    mix_sources,
    solve_exponent,
)
from holdfast.llm.queries import mixture_draws
from tests.llm.corpora import (
    create_docs_df,
    assert_columns_pass_through,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import collect_rows

TOKENS = np.array([100.0, 2_000.0, 90_000.0])
SOURCES = np.array([3.0, 2.0, 1.0])


def entropy_and_epochs(exponent):
    token_counts = np.repeat(TOKENS, SOURCES.astype(int))
    weights = token_counts**exponent / (token_counts**exponent).sum()
    return (
        -weights @ np.log2(weights),
        (weights * token_counts.sum() / token_counts).max(),
    )


def test_exponent_reaches_target_entropy_unless_limited_by_max_epochs():
    unconstrained = solve_exponent(
        TOKENS, SOURCES, MixtureConfig(target_entropy=2.0, max_epochs=1000)
    )
    assert entropy_and_epochs(unconstrained)[0] == pytest.approx(2.0)
    constrained = solve_exponent(
        TOKENS, SOURCES, MixtureConfig(target_entropy=2.0, max_epochs=4)
    )
    assert constrained > unconstrained and entropy_and_epochs(constrained)[
        1
    ] == pytest.approx(4)


@pytest.mark.parametrize(("target", "exponent"), [(0.0, 1.0), (9.0, 0.0)])
def test_exponent_is_clamped_for_unreachable_target(target, exponent):
    config = MixtureConfig(target_entropy=target, max_epochs=1000)
    assert solve_exponent(TOKENS, SOURCES, config) == pytest.approx(exponent, abs=1e-9)


def test_rejects_budget_above_max_epochs():
    with pytest.raises(ValueError, match="budget"):
        MixtureConfig(budget=5, max_epochs=4)


def test_sampling_fills_each_source_budget_block_by_block(spark):
    doc_counts = {"hot": 900, "warm": 200, None: 40}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (i, generate_text(i, 10 + i % 21), source) for i, source in enumerate(sources)
    ]
    config = MixtureConfig(target_entropy=1.3, block_documents=16)
    docs_df = create_docs_df(spark, rows)
    samples = sample_mixture(docs_df, config).collect()
    assert Counter(samples) == Counter(
        sample_mixture(docs_df.repartition(7), config).collect()
    )

    token_counts = {
        name: sum(len(split_words(t)) for _, t, s in rows if s == name)
        for name in doc_counts
    }
    weights = {
        name: count ** samples[0].exponent for name, count in token_counts.items()
    }
    for name in doc_counts:
        source_samples = [sample for sample in samples if sample.source == name]
        budget = sum(token_counts.values()) * weights[name] / sum(weights.values())
        assert sum(sample.n_tokens for sample in source_samples) == pytest.approx(
            budget, abs=16
        )
        docs_per_epoch = Counter(sample.epoch for sample in source_samples)
        assert all(
            docs_per_epoch[epoch] == doc_counts[name]
            for epoch in range(max(docs_per_epoch))
        )

    blocks_by_epoch = defaultdict(lambda: defaultdict(set))
    for sample in sorted(samples, key=lambda sample: sample.block_rank):
        if sample.source == "warm":
            blocks_by_epoch[sample.epoch][sample.block].add(sample.doc_id)
    full_epoch = blocks_by_epoch[0]
    partial_epoch = blocks_by_epoch[1]
    assert list(partial_epoch) != list(full_epoch)[: len(partial_epoch)]
    assert all(
        partial_epoch[block] == full_epoch[block] for block in list(partial_epoch)[:-1]
    )


def test_mix_sources_returns_sampled_documents_with_original_columns(spark):
    docs_df = create_docs_df(spark, make_edge_case_rows())
    mixed_rows = assert_columns_pass_through(mix_sources(docs_df), docs_df)
    sample_counts = Counter(
        collect_rows(sample_mixture(docs_df), "doc_id", "source", "n_tokens")
    )
    assert (
        Counter(
            (doc_id, source, len(split_words(text)))
            for doc_id, text, source in mixed_rows
        )
        == sample_counts
    )
    assert (
        sample_counts[9, "web", 60] > 2
        and sample_counts[None, "web", 30]
        and sample_counts[10, None, 60]
    )
    assert all(num_tokens for _, _, num_tokens in sample_counts)


def test_corpus_without_words_yields_no_samples(spark, empty_corpus):
    assert collect_rows(mixture_draws(spark, empty_corpus)) == []
    assert (
        collect_rows(sample_mixture(create_docs_df(spark, make_edge_case_rows()[:3])))
        == []
    )
