"""Test base PII spans against reference regexes and the boosted trees on held-out examples.

All addresses, numbers and credentials in this file are synthetic.
"""

import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.pii.boosting import BoostedTrees
from holdfast.llm.pii.candidates import is_plain_prose, generate_candidates
from holdfast.llm.pii.examples import EXAMPLE_COLUMNS, generate_synthetic_examples
from holdfast.llm.pii.patterns import BASE_KINDS, find_base_spans
from holdfast.llm.pii.redaction import fit_span_model, redact
from holdfast.llm.queries import personal_data_spans
from holdfast.session import create_small_df
from tests.llm.corpora import (
    create_docs_df,
    assert_columns_pass_through,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a@.+- ()0é٣\n",
    "a@b.c",
    "1.2",
    "255",
    "256",
    "007",
    "4111",
    "1111",
    "+49 30",
    "1" * 12,
]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)


def passes(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits[::-1])
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if passes(kind, match[0])
    ]


@pytest.fixture(scope="module")
def background(spark):
    return create_docs_df(spark, [(i, generate_text(i, 100), None) for i in range(20)])


@pytest.fixture(scope="module")
def model(background):
    return fit_span_model(generate_synthetic_examples(background))


def test_counts_and_digests_match_reference_patterns(spark, corpus, corpus_rows):
    rows = collect_rows(personal_data_spans(spark, corpus))
    expected = []
    base_spans = {}
    for doc_id, text, _ in corpus_rows:
        spans = find_reference_spans(text or "")
        base_spans[doc_id] = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_KINDS]
        expected.append(
            (doc_id, *counts, sha256(",".join(base_spans[doc_id]).encode()).hexdigest())
        )
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(set(base_spans[row[0]]) <= set(row[-1].split(",")) for row in rows)
    candidate_ids = {
        doc_id
        for doc_id, text, _ in corpus_rows
        if re.search(r"@|\d\d|AKIA", text or "")
    }
    assert set() < {row[0] for row in rows if row[-1]} <= candidate_ids


def test_empty_corpus_has_no_spans(spark, empty_corpus):
    assert collect_rows(personal_data_spans(spark, empty_corpus)) == []


@settings(deadline=None, max_examples=1500)
@given(EDGE_CASE_TEXTS)
def test_base_spans_match_reference_patterns(text):
    assert find_base_spans(text) == find_reference_spans(text)


@settings(deadline=None)
@given(EDGE_CASE_TEXTS | st.text())
def test_model_added_spans_do_not_overlap_other_spans(model, text):
    detected = model.find(text)
    coverage = Counter(
        offset for span in detected for offset in range(span.start, span.end)
    )
    assert [
        span for span, is_base in detected.items() if is_base
    ] == find_reference_spans(text)
    added = [span for span, is_base in detected.items() if not is_base]
    assert all(
        coverage[offset] == 1
        for span in added
        for offset in range(span.start, span.end)
    )


@settings(max_examples=500)
@given(
    st.lists(st.sampled_from([*"aA-. é", "abcdefghijklmnop"]), max_size=8).map("".join)
)
def test_plain_prose_has_no_candidates(text):
    assert not (is_plain_prose(text.encode()) and list(generate_candidates(text)))


@pytest.mark.parametrize("run", ["a", "1", "1.", "a.", "+1", "A", "a-", ":"])
def test_detects_email_after_long_repeated_prefix(model, run):
    repeats = 5_000 if run in ("1.", "+1") else 200_000
    text = run * repeats + " ann@example.org"
    assert ("email", len(text) - 15, len(text)) in model.find(text)


def test_high_precision_and_recall_on_held_out_examples(background, model):
    def get_char_positions(get_spans):
        spans = [(i, span) for i, row in enumerate(examples) for span in get_spans(row)]
        return {
            (i, offset) for i, span in spans for offset in range(span.start, span.end)
        }

    examples = generate_synthetic_examples(background, count=1000, seed=1).collect()
    expected = get_char_positions(lambda row: row.spans)
    predicted = get_char_positions(lambda row: model.find(row.text))
    assert len(expected & predicted) > 0.95 * max(len(expected), len(predicted))
    assert len(
        expected & get_char_positions(lambda row: find_base_spans(row.text))
    ) < 0.4 * len(expected)


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = (features[:, 0] > 0.3) != (features[:, 1] > -0.3)
    trees = BoostedTrees.fit(features[:2000], labels[:2000], size=20)
    assert ((trees(features[2000:]) > 0) == labels[2000:]).mean() > 0.96


def test_fit_rejects_examples_without_candidates(spark):
    with pytest.raises(ValueError, match="too few"):
        fit_span_model(
            create_small_df(spark, [("plain words", []), (None, None)], EXAMPLE_COLUMNS)
        )


def test_redaction_replaces_only_pii(spark, model):
    cases = {
        "😀 write to ann@example.org from 10.0.0.1": "😀 write to [EMAIL] from [IP]",
        "ring +1 (202) 555-0143 4111111111111111 now": "ring [PHONE] [CARD] now",
        "use password=x7Kq92mPz4 or bob [at] example [dot] org": "use password=[SECRET] or [EMAIL]",
        "a@10.0.0.1 twice": "[EMAIL] twice",
        "ask jürgen@example.org": "ask [EMAIL]",
    }
    non_pii_rows = [
        *make_edge_case_rows(),
        (50, "On 2024-03-15 version 2.0.1234 met invoice 1234567890.", None),
    ]
    docs_df = create_docs_df(spark, [(0, text, None) for text in cases] + non_pii_rows)
    expected = [(0, text, None) for text in cases.values()]
    expected += [(doc_id, text or "", source) for doc_id, text, source in non_pii_rows]
    assert Counter(
        assert_columns_pass_through(redact(docs_df, model), docs_df)
    ) == Counter(expected)
