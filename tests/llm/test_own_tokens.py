"""Tests for the packed count of tokens unique to each set, checked against a Python reference."""

import random
from collections import Counter

import numpy as np

from holdfast.llm import own_tokens
from holdfast.llm.own_tokens import count_own_tokens
from tests.llm.corpora import create_docs_df
from tests.support import collect_rows


def compute_token_counts(spark, token_sets):
    """Serialise (owner, tokens) pairs as documents and count the tokens unique to each owner."""

    def parse_token_sets(texts):
        arrays = [np.array(list(map(int, text.split())), np.int64) for text in texts]
        return [(values[0], values[1:]) for values in arrays]

    rows = [
        (None, " ".join(map(str, [owner, *tokens])), None)
        for owner, tokens in token_sets
    ]
    return dict(
        collect_rows(
            count_own_tokens(
                create_docs_df(spark, rows), parse_token_sets, all_tokens=0
            )
        )
    )


def test_counts_match_python_reference_across_partitions(spark):
    rng = random.Random(0)
    vocabulary = [rng.getrandbits(64) - 2**63 for _ in range(3000)]
    token_sets = {
        owner: {7, *rng.sample(vocabulary, rng.randrange(60))}
        for owner in range(1, 100)
    }
    token_sets |= {-(2**63): {-(2**63)}, 2**63 - 1: {2**63 - 1, 7}, 100: set()}
    doc_freq = Counter(token for tokens in token_sets.values() for token in tokens)
    expected = Counter(
        owner
        for owner, tokens in token_sets.items()
        for token in tokens
        if doc_freq[token] == 1
    )
    assert (
        compute_token_counts(
            spark, [*token_sets.items(), *list(token_sets.items())[::3]]
        )
        == expected
    )


def test_truncated_token_collisions_only_undercount(spark):
    colliding_tokens = [(high_bits << 32) + 5 for high_bits in range(1000)]
    assert compute_token_counts(
        spark, [(1, colliding_tokens[:500]), (2, [*colliding_tokens[500:], 6])]
    ) == {2: 1}


def test_input_without_tokens_returns_no_counts(spark):
    assert (
        compute_token_counts(spark, []) == compute_token_counts(spark, [(1, [])]) == {}
    )


def test_buffers_are_bounded_and_deduplicate_shared_tokens(monkeypatch):
    monkeypatch.setattr(
        own_tokens, "BUFFER_TOKENS", 100 * (1 + own_tokens.SET_OVERHEAD)
    )
    buffers = list(
        own_tokens._iter_buffers((owner, np.array([7])) for owner in range(1, 251))
    )
    assert [len(buffer) for buffer in buffers] == [100, 100, 50]
    (entries,) = own_tokens._pack_buckets(buffers[0], 32)["entries"].to_pylist()
    assert np.frombuffer(entries, own_tokens.ENTRY_DTYPE).tolist() == [
        (7, own_tokens.SHARED)
    ]
