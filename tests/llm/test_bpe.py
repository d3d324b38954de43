"""Tests for the BPE tokenizer: parity with tiktoken and encode/decode round trips."""

from hashlib import sha256

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.bpe import SPLIT_PATTERN, PerfectHash, Tokenizer, decode, encode
from holdfast.llm.queries import token_digests
from holdfast.session import create_small_df
from tests.llm.corpora import create_docs_df, make_edge_case_rows
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file()


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    options = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": tokenizer.ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("expected", **options).encode_ordinary


def test_digests_match_tiktoken(spark, corpus, corpus_rows, expected_ids):
    expected = []
    for doc_id, text, _ in corpus_rows:
        ids = expected_ids(text or "")
        digests = [
            sha256(x.encode()).hexdigest()
            for x in (" ".join(map(str, ids)), text or "")
        ]
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(collect_rows(token_digests(spark, corpus)), expected)


def test_empty_corpus_has_no_digests(spark, empty_corpus):
    assert collect_rows(token_digests(spark, empty_corpus)) == []


@settings(deadline=None, max_examples=300)
@given(
    st.text(st.characters(exclude_categories=["Cs", "Cn"]))
    | st.text("ab's \n\x1c\x85 1.")
)
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, expected_ids, text):
    ids = tokenizer.encode([text])
    assert ids.to_pylist() == [expected_ids(text)]
    assert tokenizer.decode(ids).to_pylist() == [text.encode()]


def test_cache_eviction_does_not_change_encoding(tokenizer, expected_ids, monkeypatch):
    monkeypatch.setattr("holdfast.llm.bpe.MEMO_BYTES", 0)
    for text in ("quixotical words", "more quixotical words"):
        assert tokenizer.encode([text]).to_pylist() == [expected_ids(text)]


@settings(deadline=None)
@given(st.lists(st.binary(max_size=20), min_size=1, max_size=200, unique=True))
def test_hash_is_minimal_and_perfect(keys):
    assert sorted(PerfectHash(keys).slots(keys)) == list(range(len(keys)))


def test_matches_whole_pre_token_unreachable_by_merges():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"xyz": 256}
    assert Tokenizer(ranks).encode(["xyz", "xyzz"]).to_pylist() == [
        [256],
        list(b"xyzz"),
    ]
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer({b"xyz": 0})


def test_decode_restores_text_and_returns_null_for_invalid_ids(spark, tokenizer):
    decoded_df = decode(
        encode(create_docs_df(spark, make_edge_case_rows()), tokenizer), tokenizer
    )
    expected = [
        (doc_id, (text or "").encode()) for doc_id, text, _ in make_edge_case_rows()
    ]
    assert_same_rows(collect_rows(decoded_df, "doc_id", "decoded"), expected)
    invalid_df = create_small_df(
        spark, [(None,), ([1, None],), ([-1],), ([10**6],)], "token_ids array<int>"
    )
    assert collect_rows(decode(invalid_df, tokenizer), "decoded") == [(None,)] * 4
