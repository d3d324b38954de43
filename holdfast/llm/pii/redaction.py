"""Train the PII span classifier and use it to detect and redact PII in a corpus."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import map_texts
from holdfast.llm.calibration import IsotonicCurve
from holdfast.llm.corpus import unique_column_name
from holdfast.llm.pii.boosting import BoostedTrees
from holdfast.llm.pii.candidates import features, is_plain_prose, generate_candidates
from holdfast.llm.pii.patterns import KINDS, Span, find_base_spans

CANDIDATE_BATCH_SIZE = 10_000
# Every Nth example is held out of training for calibration and threshold selection.
CALIBRATION_EVERY = 4
THRESHOLDS = (0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99)

_UNCOVERED = re.compile(b"\0+")


@dataclass(frozen=True)
class SpanModel:
    """Boosted-tree span classifier with a calibration curve and per-kind probability thresholds."""

    trees: BoostedTrees
    curve: IsotonicCurve
    thresholds: dict[str, float]

    def find(self, text: str) -> dict[Span, bool]:
        """Return a mapping of detected spans to their ``is_base`` flag, ordered by kind and start.

        Accepted candidates are added in descending score order, skipping any that start or end
        inside an existing span. A candidate that contains existing spans adds only the characters
        they don't cover.
        """
        detected: dict[Span, bool] = {}
        covered = bytearray(len(text))
        interior = bytearray(len(text) + 1)

        def add_span(span: Span, is_base: bool) -> None:
            detected[span] = is_base
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
            interior[span.start + 1 : span.end] = b"\1" * (span.end - span.start - 1)

        def get_uncovered_parts(span: Span) -> list[Span]:
            if interior[span.start] or interior[span.end]:
                return []
            gaps = _UNCOVERED.finditer(covered, span.start, span.end)
            return [Span(span.kind, *gap.span()) for gap in gaps]

        for span in find_base_spans(text):
            add_span(span, is_base=True)
        accepted = []
        candidates = filter(get_uncovered_parts, generate_candidates(text))
        while batch := list(islice(candidates, CANDIDATE_BATCH_SIZE)):
            margins = self.trees(
                np.array([features(text, span) for span in batch], dtype=float)
            )
            for span, margin, probability in zip(
                batch, margins, self.curve(margins), strict=True
            ):
                if probability >= self.thresholds[span.kind]:
                    accepted.append((-margin, span))
        for _, span in sorted(accepted):
            for part in get_uncovered_parts(span):
                add_span(part, is_base=False)
        sorted_spans = sorted(
            detected, key=lambda span: (KINDS.index(span.kind), span.start)
        )
        return {span: detected[span] for span in sorted_spans}


def fit_span_model(
    examples: DataFrame, max_examples: int = 20_000, precision: float = 0.97
) -> SpanModel:
    """Train on at most ``max_examples`` rows of ``text`` and ground-truth ``spans``.

    Each kind uses the lowest threshold that reaches ``precision`` on the calibration set, or the
    highest threshold if none does.
    """
    valid_df = examples.select("text", "spans").dropna()
    samples = [
        (
            features(text, span),
            span in map(tuple, true_spans),
            span.kind,
            i % CALIBRATION_EVERY == 0,
        )
        for i, (text, true_spans) in enumerate(
            valid_df.orderBy(F.xxhash64("text")).take(max_examples)
        )
        for span in generate_candidates(text)
    ]
    if len({is_holdout for *_, is_holdout in samples}) < 2:
        raise ValueError("the examples hold too few candidates to learn from")
    feature_matrix, labels, kinds, is_holdout = map(
        np.array, zip(*samples, strict=True)
    )
    trees = BoostedTrees.fit(feature_matrix[~is_holdout], labels[~is_holdout])

    margins, labels, kinds = (
        trees(feature_matrix[is_holdout]),
        labels[is_holdout],
        kinds[is_holdout],
    )
    bins, bin_ids = np.unique(margins, return_inverse=True)
    curve = IsotonicCurve.fit(
        zip(bins, np.bincount(bin_ids, labels), np.bincount(bin_ids), strict=True)
    )

    def meets_precision(kind: str, threshold: float) -> bool:
        accepted_labels = labels[(kinds == kind) & (curve(margins) >= threshold)]
        return accepted_labels.sum() >= precision * len(accepted_labels)

    thresholds = {
        kind: next((t for t in THRESHOLDS if meets_precision(kind, t)), THRESHOLDS[-1])
        for kind in KINDS
    }
    return SpanModel(trees, curve, thresholds)


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return ``doc_id`` and the detected ``spans`` for each row, in one pass without a shuffle.

    A span has a ``kind``, ``start`` and ``end`` offsets in code points, and an ``is_base`` flag.
    Only base spans of different kinds can overlap. Empty texts have no spans.
    """

    def detect_spans(text: bytes) -> list[tuple]:
        detected = (
            {} if is_plain_prose(text) else model.find(text.decode(errors="replace"))
        )
        return [(*span, is_base) for span, is_base in detected.items()]

    schema = "spans array<struct<kind: string, start: int, end: int, is_base: boolean>>"
    return map_texts(
        docs.select("doc_id", "text"),
        lambda texts: [list(map(detect_spans, texts))],
        schema,
    )


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Adjacent or overlapping spans are merged and use the first span's placeholder. Null text becomes
    an empty string.
    """

    def redact_text(data: bytes) -> str:
        text = data.decode(errors="replace")
        parts = []
        cursor = 0
        detected = {} if is_plain_prose(data) else model.find(text)
        for span in sorted(detected, key=lambda span: span.start):
            if span.start > cursor or not parts:
                parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
            cursor = max(cursor, span.end)
        return "".join([*parts, text[cursor:]])

    temp_col = unique_column_name(docs, "clean")
    redacted_df = map_texts(
        docs,
        lambda texts: [list(map(redact_text, texts))],
        f"{temp_col} string",
        keep_text=True,
    )
    return redacted_df.withColumn("text", F.col(temp_col)).drop(temp_col)
