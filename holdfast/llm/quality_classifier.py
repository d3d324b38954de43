"""A quality classifier: kernel ridge regression on document statistics, with calibrated scores.

Random Fourier features (Rahimi and Recht 2007) approximate a Gaussian kernel with a fixed number of
columns, so training needs only the normal equations, which are aggregated per partition. Isotonic
regression then maps ridge scores to probabilities. It is fitted to leave-one-out scores to avoid
in-sample bias. Every labelled row is used, and the data collected to the driver is bounded
regardless of input size.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import to_list_array, map_texts, sum_vectors
from holdfast.llm.calibration import IsotonicCurve
from holdfast.llm.corpus import checkpoint, unique_column_name
from holdfast.llm.words import HashedWords, distinct
from holdfast.operators.joins import salted_join

ACCEPT_THRESHOLD = 0.7
# Each character class contributes one statistic, based on its relative frequency in the text.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&@^~",
    "|<>{}[]\\/=_",
    "\n",
)
NUM_STATISTICS = len(CHARACTER_CLASSES) + 7
# Clip statistics at this many standard deviations to keep outliers near the training data.
MAX_Z_SCORE = 5.0
MIN_STDDEV = 0.05
SCORE_STEPS = 1000
ROWS_PER_TASK = 20_000


def text_statistics(texts: list[bytes]) -> np.ndarray:
    """Compute ``NUM_STATISTICS`` length, character and repetition statistics for each text."""
    words = HashedWords(texts, lower=True)
    class_matrix = np.float64(
        [[chr(code) in chars for chars in CHARACTER_CLASSES] for code in range(256)]
    )
    statistics = np.zeros((len(texts), NUM_STATISTICS))
    ngrams = words.windows(1), words.windows(3)
    for row, text, unigrams, trigrams in zip(statistics, texts, *ngrams, strict=True):
        if not len(unigrams):
            continue
        lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
        ratios = [
            *np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            @ class_matrix
            / len(text),
            1 - len(distinct(unigrams)) / len(unigrams),
            (len(trigrams) - len(distinct(trigrams))) / len(unigrams),
            np.count_nonzero(unigrams[1:] == unigrams[:-1]) / len(unigrams),
            1 - len(set(lines)) / len(lines),
            sum(line[-1] not in b".!?\"'" for line in lines) / len(lines),
        ]
        row[:-2] = np.sqrt(ratios)
        row[-2:] = np.log([len(unigrams), len(text) / len(unigrams)])
    return statistics


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``statistics`` for each row. Texts without words get all zeros."""
    return map_texts(
        docs.select("doc_id", "text"),
        lambda texts: [to_list_array(text_statistics(texts))],
        "statistics array<double>",
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features that approximate a Gaussian kernel, plus a final intercept column."""

    means: np.ndarray
    deviations: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls,
        means: np.ndarray,
        stddevs: np.ndarray,
        size: int,
        bandwidth: float,
        seed: int,
    ) -> FourierFeatures:
        rng = np.random.default_rng(seed)
        frequencies = rng.normal(scale=1 / bandwidth, size=(len(means), size))
        return cls(means, stddevs, frequencies, rng.uniform(0, 2 * np.pi, size))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        scaled = ((statistics - self.means) / self.deviations).clip(
            -MAX_Z_SCORE, MAX_Z_SCORE
        )
        features = np.cos(scaled @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression ``weights`` over ``features``, with a score calibration ``curve``."""

    features: FourierFeatures
    weights: np.ndarray
    curve: IsotonicCurve

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row, or 0 for texts without words.

        Results are rounded so that identical texts get the same score regardless of batching.
        """
        probs = self.curve(self.features(statistics) @ self.weights).round(9)
        return probs * statistics.any(axis=1)


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    n_features: int = 384,
    bandwidth: float = 5.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (0 or 1) from :func:`document_statistics`.

    Null labels and labels without a matching document are ignored, and multiple labels for one id
    are averaged. If there is only one class, every text with words scores as that class; if there
    are no labels, it scores 1.
    """
    valid_labels = labels.filter(F.col("quality").isNotNull())
    targets = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    examples = checkpoint(
        salted_join(statistics, targets, "doc_id").select("statistics", "label")
    )
    stat_cols = [F.col("statistics")[i] for i in range(NUM_STATISTICS)]
    n_examples, means, stddevs = examples.agg(
        F.count("*"),
        F.array(*[F.coalesce(F.avg(column), F.lit(0.0)) for column in stat_cols]),
        F.array(
            *[
                F.greatest(F.stddev_pop(column), F.lit(MIN_STDDEV))
                for column in stat_cols
            ]
        ),
    ).first()
    features = FourierFeatures.draw(
        np.array(means), np.array(stddevs), n_features, bandwidth, seed
    )
    dim = n_features + 1
    if not n_examples:
        return QualityModel(features, np.zeros(dim), IsotonicCurve([0.0], [1.0]))

    def compute_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
        design = features(_to_feature_matrix(batch))
        return (design.T @ np.column_stack([design, batch["label"].to_numpy()])).ravel()

    examples = examples.coalesce(1 + n_examples // ROWS_PER_TASK)
    sums = sum_vectors(examples, compute_normal_equations, dim * (dim + 1)).reshape(
        dim, dim + 1
    )
    gram_inverse = np.linalg.inv(sums[:, :-1] + penalty * np.eye(dim))
    weights = gram_inverse @ sums[:, -1]

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            design = features(_to_feature_matrix(batch))
            label = batch["label"].to_numpy()
            leverage = np.einsum("ij,ij->i", design @ gram_inverse, design)
            score = ((design @ weights - leverage * label) / (1 - leverage)).clip(-1, 2)
            yield pa.record_batch(
                {"step": np.rint(score * SCORE_STEPS), "label": label}
            )

    bins = examples.mapInArrow(
        score_leave_one_out, "step double, label double"
    ).groupBy("step")
    histogram = bins.agg(F.sum("label"), F.count("*")).collect()
    points = [
        (bin_id / SCORE_STEPS, label_sum, count)
        for bin_id, label_sum, count in histogram
    ]
    return QualityModel(features, weights, IsotonicCurve.fit(points))


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row of :func:`document_statistics`."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.probabilities(_to_feature_matrix(batch))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return statistics.mapInArrow(
        predict, statistics.select("doc_id").schema.add("score", "double")
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Keep rows whose text scores at least ``min_score``, in one pass without a shuffle."""
    score_col = unique_column_name(docs, "score")
    scored_df = map_texts(
        docs,
        lambda texts: [model.probabilities(text_statistics(texts))],
        f"{score_col} double",
        keep_text=True,
    )
    return scored_df.filter(F.col(score_col) >= min_score).drop(score_col)


def _to_feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["statistics"].flatten().to_numpy().reshape(-1, NUM_STATISTICS)
