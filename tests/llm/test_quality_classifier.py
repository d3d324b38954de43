"""Test classifier components against NumPy references and check accuracy on held-out labels."""

import zlib
from collections import Counter

import numpy as np
import pytest

from holdfast.llm import quality_classifier as classifier
from holdfast.llm.queries import quality_scores
from holdfast.session import create_small_df
from tests.llm.conftest import write_corpus
from tests.llm.corpora import (
    create_docs_df,
    assert_columns_pass_through,
    make_edge_case_rows,
    generate_text,
    read_corpus_rows,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


def fit(docs_df, labels):
    labels_df = create_small_df(
        docs_df.sparkSession, labels, "doc_id long, quality int"
    )
    return classifier.fit_quality_model(
        classifier.document_statistics(docs_df), labels_df
    )


def test_predicts_held_out_labels_without_leakage(spark, medium, tmp_path):
    labels = read_corpus_rows(medium, "labels")
    scores = collect_rows(quality_scores(spark, medium))
    predictions = {
        doc_id: prediction for doc_id, held_out, _, prediction in scores if held_out
    }
    for quality in (0, 1):
        class_predictions = [
            predictions[doc_id]
            for doc_id, label in labels
            if is_held_out(doc_id) and label == quality
        ]
        assert class_predictions.count(quality) >= 0.9 * len(class_predictions) > 0

    flipped_labels = [
        (doc_id, 1 - label if is_held_out(doc_id) else label)
        for doc_id, label in labels
    ]
    rows_without_source = [
        (doc_id, text, None) for doc_id, text, _ in read_corpus_rows(medium)
    ]
    rerun_scores = collect_rows(
        quality_scores(
            spark, write_corpus(spark, tmp_path, rows_without_source, flipped_labels)
        )
    )
    assert [row[2] for row in rerun_scores] == pytest.approx(
        [row[2] for row in scores], abs=1e-6
    )


def test_scores_every_edge_case_row(spark, corpus, corpus_rows):
    rows = collect_rows(quality_scores(spark, corpus))
    assert_same_rows(
        [row[:2] for row in rows],
        [(doc_id, is_held_out(doc_id)) for doc_id, *_ in corpus_rows],
    )
    assert all(
        0 <= score <= 1 and prediction == (score >= 0.7)
        for *_, score, prediction in rows
    )


def test_empty_corpus_has_no_scores(spark, empty_corpus):
    assert collect_rows(quality_scores(spark, empty_corpus)) == []


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 4))
    feature_map = classifier.FourierFeatures.draw(
        np.zeros(4), np.ones(4), 20_000, 2.0, 0
    )
    features = feature_map(points)[:, :-1]
    sq_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-sq_distances / (2 * 2.0**2)), abs=0.04
    )


def test_distributed_fit_matches_ridge_solution_and_drops_low_quality_docs(
    spark, monkeypatch
):
    monkeypatch.setattr(classifier, "ROWS_PER_TASK", 10)
    # Every third text is corrupted on purpose.
    texts = [
        generate_text(i, 30 + i).replace(" ", " " if i % 3 else "$$$ ")
        for i in range(90)
    ]
    labels = [(i, int(i % 3 > 0)) for i in range(60)]
    rows = [(i, text, None) for i, text in enumerate(texts)] + [
        (None, texts[1], None)
    ] * 2
    docs_df = create_docs_df(spark, rows)
    model = fit(docs_df, labels)

    design = model.features(
        classifier.text_statistics([text.encode() for text in texts[:60]])
    )
    gram = design.T @ design + 0.1 * np.eye(design.shape[1])
    expected_weights = np.linalg.solve(gram, design.T @ [label for _, label in labels])
    assert model.weights == pytest.approx(expected_weights, abs=1e-8)
    filtered = assert_columns_pass_through(
        classifier.drop_low_quality(docs_df, model), docs_df
    )
    assert Counter(filtered) == Counter(row for row in rows if "$" not in row[1])


@pytest.mark.parametrize(("labels", "score"), [([], 1.0), ([(4, 0), (5, 0)], 0.0)])
def test_non_blank_texts_get_constant_score_with_fewer_than_two_classes(
    spark, labels, score
):
    docs_df = create_docs_df(spark, make_edge_case_rows())
    scores_df = classifier.score_quality(
        classifier.document_statistics(docs_df), fit(docs_df, labels)
    )
    expected = [
        (doc_id, score if split_words(text) else 0.0)
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert_same_rows(collect_rows(scores_df), expected)
