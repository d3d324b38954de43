"""Tests comparing HMM recursions to path enumeration and corpus scores to a unigram reference."""

import math
import tracemalloc
import zlib
from collections import Counter
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.llm import hmm, word_blocks
from holdfast.llm.corpus import in_fold
from holdfast.llm.hmm import HiddenMarkovModel
from holdfast.llm.language_model import (
    TrainingConfig,
    Vocabulary,
    score_documents,
    score_encoded,
    train_model,
)
from holdfast.llm.queries import language_model_scores
from holdfast.llm.words import factorise_hashes
from tests.llm.corpora import create_docs_df, make_edge_case_rows, split_words
from tests.support import assert_same_rows, get_physical_plan, collect_rows

MASSES = np.array([5.0, 3.0, 1.0, 1.0])
SEQUENCES = [
    np.array(symbols) for symbols in ([2], [0, 1, 3, 0, 2], [1, 1], [3, 0, 0, 0, 1])
]


def enumerate_state_paths(model, symbols):
    """Yield every hidden state path with its joint probability."""
    for states in product(range(len(model.initial)), repeat=len(symbols)):
        transition_prob = math.prod(
            model.transitions[transition] for transition in pairwise(states)
        )
        yield states, model.initial[states[0]] * transition_prob * model.emissions[
            symbols, states
        ].prod()


def reference_unigram_scores(rows):
    """Return each row's ID, held-out flag, total/known/training token counts and unigram score."""
    token_lists = [[*split_words(text, lower=True), None] for _, text, _ in rows]
    held_out_flags = [
        doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0
        for doc_id, *_ in rows
    ]
    counts = Counter(
        token
        for tokens, held_out in zip(token_lists, held_out_flags)
        if not held_out
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        (
            row[0],
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            math.fsum(
                math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
            ),
        )
        for row, tokens, held_out in zip(rows, token_lists, held_out_flags, strict=True)
    ]


def test_likelihoods_and_expected_counts_match_path_enumeration():
    model = HiddenMarkovModel.random(MASSES, states=3, seed=1)
    model = model.re_estimated(model.expected_counts(SEQUENCES), MASSES)
    likelihoods = [
        sum(prob for _, prob in enumerate_state_paths(model, symbols))
        for symbols in SEQUENCES
    ]
    assert model.log10_likelihoods(SEQUENCES) == pytest.approx(np.log10(likelihoods))

    initial = np.zeros(3)
    transitions = np.zeros((3, 3))
    emissions = np.zeros((4, 3))
    for symbols, likelihood in zip(SEQUENCES, likelihoods, strict=True):
        for states, prob in enumerate_state_paths(model, symbols):
            initial[states[0]] += prob / likelihood
            np.add.at(emissions, (symbols, states), prob / likelihood)
            for transition in pairwise(states):
                transitions[transition] += prob / likelihood
    assert model.expected_counts(SEQUENCES) == pytest.approx(
        np.vstack([initial, transitions, emissions]).flat
    )


@pytest.mark.parametrize("limit", [0, 4, 100])
def test_chunked_scoring_matches_standard_forward_algorithm(monkeypatch, limit):
    rng = np.random.default_rng(0)
    sequences = [
        rng.integers(4, size=length) for length in (5003, 1, 2, 3, 4, 99, 100, 101)
    ]
    model = HiddenMarkovModel.random(MASSES, states=3, seed=1)
    model = model.re_estimated(model.expected_counts(SEQUENCES), MASSES)
    expected = model.log10_likelihoods(sequences)
    monkeypatch.setattr(hmm, "LOCKSTEP_SYMBOLS", limit)
    assert model.log10_likelihoods(sequences) == pytest.approx(expected, rel=1e-12)


def test_long_sequence_is_fully_scored_with_bounded_memory():
    symbols = np.random.default_rng(0).integers(4, size=1_000_003, dtype=np.uint16)
    unigram_probs = MASSES / MASSES.sum()
    random_model = HiddenMarkovModel.random(MASSES, states=8, seed=0)
    unigram_model = HiddenMarkovModel(
        random_model.initial,
        random_model.transitions,
        np.tile(unigram_probs[:, None], 8),
    )
    tracemalloc.start()
    (score,) = unigram_model.log10_likelihoods([symbols])
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert score == pytest.approx(np.log10(unigram_probs)[symbols].sum(), rel=1e-12)
    assert peak < 4 * 2**20


def test_training_increases_likelihood_and_keeps_probabilities_normalised():
    rng = np.random.default_rng(0)
    sequences = [rng.choice([2 * (i % 2), 2 * (i % 2) + 1], 50) for i in range(200)]
    symbol_counts = np.bincount(np.concatenate(sequences)).astype(float)
    model = HiddenMarkovModel.random(symbol_counts, states=2, seed=0)
    log_likelihoods = []
    for _ in range(5):
        log_likelihoods.append(model.log10_likelihoods(sequences).sum())
        model = model.re_estimated(model.expected_counts(sequences), symbol_counts)
    assert log_likelihoods == sorted(log_likelihoods) and log_likelihoods[
        -1
    ] / 10_000 > math.log10(0.48)
    all_pairs = [np.array(pair) for pair in product(range(4), repeat=2)]
    assert (10 ** model.log10_likelihoods(all_pairs)).sum() == pytest.approx(1)


def test_baseline_matches_reference_and_model_beats_it_on_held_out_data(
    spark, corpus, corpus_rows
):
    rows = collect_rows(language_model_scores(spark, corpus))
    assert_same_rows([row[:-1] for row in rows], reference_unigram_scores(corpus_rows))
    assert all(-math.inf < row[-1] < 0 for row in rows)
    assert (
        sum(
            score - baseline
            for doc_id, held_out, *_, baseline, score in rows
            if held_out and doc_id >= 100
        )
        > 0
    )


def test_single_state_model_equals_unigram_model_with_few_frequent_words(
    spark, corpus_rows
):
    config = TrainingConfig(states=1, frequent_words=20, passes=1)
    rows = collect_rows(
        score_documents(create_docs_df(spark, corpus_rows), in_fold(10, 0), config)
    )
    assert_same_rows(
        rows, [(*row, row[-1]) for row in reference_unigram_scores(corpus_rows)]
    )


def test_rare_words_have_individual_emission_probabilities(spark):
    # Two synthetic languages, each with one frequent word and five equally rare words.
    train_texts = [f"{x} {x} {x} {x}{i % 5} " * 10 for x in "ab" for i in range(20)]
    rare_words = [f"{x}{i}" for x in "ab" for i in range(5)]
    eval_texts = ["a a a a0 a a", "a a a b0 a a", "unseen", *rare_words]
    docs_df = create_docs_df(
        spark, [(i, text, None) for i, text in enumerate(eval_texts + train_texts)]
    )
    config = TrainingConfig(states=2, frequent_words=2)
    scores_df = score_documents(
        docs_df, F.col("doc_id") < len(eval_texts), config
    ).filter("held_out")
    gains = [
        score - baseline
        for _, baseline, score in collect_rows(
            scores_df, "doc_id", "base_score", "score"
        )
    ]
    same_language_gain, mixed_language_gain, unseen_gain, *rare_word_gains = gains
    assert same_language_gain > mixed_language_gain + 0.3
    # Per-word emissions only redistribute the rare words' combined probability mass.
    assert np.mean(10 ** np.array(rare_word_gains)) == pytest.approx(10**unseen_gain)


def test_all_tokens_are_unknown_with_empty_training_set(spark):
    scores_df = score_documents(
        create_docs_df(spark, make_edge_case_rows()),
        F.lit(True),
        TrainingConfig(passes=1),
    )
    assert set(collect_rows(scores_df, "n_known", "train_tokens", "base_score")) == {
        (0, 0, 0.0)
    }


def test_empty_corpus_has_no_scores(spark, empty_corpus):
    assert collect_rows(language_model_scores(spark, empty_corpus)) == []


def test_batched_blocks_preserve_scores_and_clean_up_intermediate_files(
    spark, tmp_path, monkeypatch
):
    def fake_scratch_folder(spark, purpose):
        scratch_dirs.append(tmp_path / f"scratch-{len(scratch_dirs)}")
        return str(scratch_dirs[-1])

    # Synthetic documents whose words are shared with all, some or none of the others.
    rows = [(i, f"a b{i % 3} c{i % 7} d{i} a " * 4, None) for i in range(40)]
    docs_df = create_docs_df(spark, rows)
    config = TrainingConfig(states=3, frequent_words=2, passes=2)
    unbatched_scores = collect_rows(
        score_documents(docs_df, F.col("doc_id") < 5, config), "doc_id", "score"
    )
    scratch_dirs = []
    monkeypatch.setattr(word_blocks, "BLOCK_TOKENS", 128)
    monkeypatch.setattr(word_blocks, "WAVES", 3)
    monkeypatch.setattr(word_blocks, "scratch_folder", fake_scratch_folder)
    batched_scores = collect_rows(
        score_documents(docs_df, F.col("doc_id") < 5, config), "doc_id", "score"
    )
    assert dict(batched_scores) == pytest.approx(dict(unbatched_scores), rel=1e-7)
    # Only the final pass's emission counts and the scores remain on disk.
    assert sum(any(scratch_dir.rglob("*.parquet")) for scratch_dir in scratch_dirs) == 2


def test_scoring_handles_large_counts_without_exploding_words(spark):
    docs_df = create_docs_df(spark, [(1, "a b c", None)]).select("doc_id", "text")
    base_vocabulary = Vocabulary.count(docs_df, frequent_words=2)
    large_count = 2**30 + 33
    vocabulary = replace(
        base_vocabulary,
        counts=base_vocabulary.counts.withColumn("count", F.lit(large_count)),
    )
    encoded = vocabulary.encode(docs_df)
    model = train_model(encoded, vocabulary, TrainingConfig(passes=1))
    scores_df = score_encoded(encoded, vocabulary, model)
    assert "Generate" not in get_physical_plan(scores_df)
    expected = 3 * math.log10((large_count + 0.1) / base_vocabulary.total) + math.log10(
        1.1 / base_vocabulary.total
    )
    assert collect_rows(scores_df, "n_known", "base_score") == [
        (4, pytest.approx(expected, rel=1e-13))
    ]


def test_expected_counts_keeps_one_trellis_in_memory():
    sequences = list(np.random.default_rng(0).integers(4, size=(500, 200)))
    model = HiddenMarkovModel.random(MASSES, states=8, seed=0)
    tracemalloc.start()
    counts = model.expected_counts(sequences).reshape(-1, 8)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert counts[-4:].sum(axis=1) == pytest.approx(
        np.bincount(np.concatenate(sequences))
    )
    assert peak < 2 * np.empty((500 * 200, 8)).nbytes


@pytest.mark.parametrize(
    "hashes", [[], [0], [3, 2, -1, 3, 0, -2, 2**63 - 1, -(2**63), 1, 2]]
)
def test_factorise_hashes_sorts_and_distinguishes_adjacent_values(hashes):
    uniques, codes = factorise_hashes(np.array(hashes, dtype=np.int64))
    assert uniques.tolist() == sorted(set(hashes)) and uniques[codes].tolist() == hashes
