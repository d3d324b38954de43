"""Tests for document metrics against a Python reference, and for per-host boilerplate removal."""

from collections import Counter

from pyspark.sql import functions as F

from holdfast.llm.line_frequency import (
    METRIC_COLUMNS,
    LineRules,
    evaluate_documents,
    strip_boilerplate,
)
from holdfast.llm.queries import line_verdicts
from tests.llm.corpora import (
    create_docs_df,
    assert_columns_pass_through,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, collect_rows

FOOTER = generate_text("footer", 22)
HOSTED_PAGES = [
    *[
        (i, f"Page  {i} of MANY\n{generate_text(i, 40)}\n\n{FOOTER}", "shop")
        for i in range(4)
    ],
    (4, f"page 7 of many\n{generate_text(4, 5)}\n{FOOTER}", "shop"),
    (5, f"{generate_text(5, 40)}\n{FOOTER}", "blog"),
    *[(i, generate_text("copied", 40), "blog") for i in (6, 7, 8, 9, 9)],
    *[(i, f"{generate_text(i or 0, 40)}\nSign up", None) for i in (10, 11, 12, None)],
]


def compute_text_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * num_repeated_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_metrics_match_python_reference(spark, corpus, corpus_rows):
    rows = collect_rows(
        line_verdicts(spark, corpus), "doc_id", *METRIC_COLUMNS, "base_failed", "kept"
    )
    expected = [
        (doc_id, *compute_text_metrics(text)) for doc_id, text, _ in corpus_rows
    ]
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(kept != failed for *_, failed, kept in rows)


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert collect_rows(line_verdicts(spark, empty_corpus)) == []


def test_removes_only_lines_repeated_across_distinct_texts_of_same_host(spark):
    actual = collect_rows(
        evaluate_documents(create_docs_df(spark, HOSTED_PAGES)),
        "doc_id",
        "removed_lines",
        "kept",
    )
    assert actual == [
        (None, [2], True),
        *[(i, [0, 4], True) for i in range(4)],
        (4, [0, 2], False),
        *[(i, [], True) for i in (5, 6, 7, 8, 9, 9)],
        *[(i, [2], True) for i in (10, 11, 12)],
    ]


def test_removes_only_lines_above_max_host_share(spark):
    extra_rows = [(100 + i, generate_text(100 + i, 30), None) for i in range(4)]
    evaluated_df = evaluate_documents(
        create_docs_df(spark, HOSTED_PAGES + extra_rows), LineRules(max_host_share=0.5)
    )
    assert collect_rows(evaluated_df.filter("size(removed_lines) > 0"), "doc_id") == [
        (i,) for i in range(5)
    ]


def test_large_host_keeps_shared_lines_only_if_short_and_infrequent(spark):
    # Map each shared line to its document IDs. Each appears in under 0.5% of the host's documents.
    long_line = " ".join(generate_text("long", 60).split())
    doc_ids_by_line = {
        long_line: range(20),
        "All rights reserved": range(100, 104),
        "Seen just three times": range(200, 203),
        "Sign up": range(300, 401),
        "the end": range(500, 600),
    }
    unique_line = F.repeat(
        F.translate(F.format_string("%d ", "id"), "0123456789", "abcdefghij"), 5
    )
    shared_lines = [
        F.when(F.col("id").isin(*ids), line) for line, ids in doc_ids_by_line.items()
    ]
    docs_df = spark.range(30_000).select(
        "id", F.concat_ws("\n", unique_line, *shared_lines), F.lit("big")
    )
    evaluated_df = evaluate_documents(docs_df.toDF("doc_id", "text", "source"))
    affected_df = evaluated_df.filter("size(removed_lines) > 0")
    assert collect_rows(
        affected_df, "doc_id", "removed_lines", "base_failed", "kept"
    ) == [
        *[(i, [1], False, False) for i in doc_ids_by_line[long_line]],
        *[
            (i, [1], True, False)
            for i in (
                *doc_ids_by_line["All rights reserved"],
                *doc_ids_by_line["Sign up"],
            )
        ],
    ]


def test_strip_boilerplate_preserves_other_lines_and_columns(spark):
    docs_df = create_docs_df(spark, HOSTED_PAGES)
    assert Counter(
        assert_columns_pass_through(strip_boilerplate(docs_df), docs_df)
    ) == Counter(
        [
            *[(i, f"{generate_text(i, 40)}\n", "shop") for i in range(4)],
            *HOSTED_PAGES[5:11],
            *[(i, generate_text(i or 0, 40), None) for i in (10, 11, 12, None)],
        ]
    )
