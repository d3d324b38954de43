"""Temperature sampling: re-weight a corpus' sources, then sample each up to its token budget.

A source's weight is its share of the tokens raised to an exponent: 1 keeps the original
distribution and 0 makes it uniform. Lowering the exponent raises the weights' entropy and upsamples
small sources more, so both an entropy target and an epoch limit can be met by bisection.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import map_texts
from holdfast.llm.corpus import checkpoint, row_key, replicate_documents
from holdfast.llm.groups import with_preceding_total
from holdfast.operators.joins import salted_join

BISECTION_ITERATIONS = 50
# Interpolates the default target entropy between the corpus (0) and uniform (1) entropies.
DEFAULT_FLATTENING = 0.75


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture settings. The epoch limit takes precedence over the entropy target.

    ``target_entropy`` is in bits. ``max_epochs`` limits the number of passes over a source.
    ``budget`` is the mixture's size as a multiple of the corpus' token count. Tokens are words.
    """

    target_entropy: float | None = None
    max_epochs: float = 4.0
    budget: float = 1.0
    block_documents: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError("the budget must be positive and can't exceed max_epochs")


def solve_exponent(
    token_counts: np.ndarray, source_counts: np.ndarray, config: MixtureConfig
) -> float:
    """Find the exponent in [0, 1], given ``source_counts[i]`` sources of size ``token_counts[i]``."""
    if len(token_counts) < 2:
        return 1.0
    shares = token_counts / (token_counts @ source_counts)

    def weights(exponent: float) -> np.ndarray:
        return shares**exponent / (shares**exponent @ source_counts)

    def entropy(exponent: float) -> float:
        return -(weights(exponent) * np.log2(weights(exponent))) @ source_counts

    def epochs(exponent: float) -> float:
        return config.budget * (weights(exponent) / shares).max()

    target = config.target_entropy
    if target is None:
        target = entropy(1) + DEFAULT_FLATTENING * (entropy(0) - entropy(1))
    return _bisect_threshold(
        lambda exponent: entropy(exponent) <= target
        and epochs(exponent) <= config.max_epochs
    )


def _bisect_threshold(predicate: Callable[[float], bool]) -> float:
    """Return the smallest value in [0, 1] that satisfies a monotonic predicate, or 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(BISECTION_ITERATIONS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def sample_mixture(
    docs: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return one row per sample, with ``doc_id``, ``source``, ``n_tokens`` and sampling metadata.

    A source's documents are hashed into blocks. Each ``epoch`` reads the blocks in a different
    order, given by ``block_rank``, until the ``source_budget`` is reached. The budget is met to
    within half a document. Sorting the samples by ``block_rank`` interleaves the sources.

    Null is treated as a separate source. Documents without words are never sampled.
    """
    sample_counts = _compute_sample_counts(docs, config).filter(F.col("copies") > 0)
    samples = sample_counts.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
    return samples.select(
        "row_key.doc_id",
        "origin.source",
        "n_tokens",
        "epoch",
        "block",
        _block_rank(F.col("epoch"), config).alias("block_rank"),
        "exponent",
        "weight",
        "source_budget",
    )


def mix_sources(docs: DataFrame, config: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Replicate each document as many times as :func:`sample_mixture` samples it."""
    return replicate_documents(
        docs, row_key("source"), _compute_sample_counts(docs, config), F.sum("copies")
    )


def _compute_sample_counts(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each row's ``copies``: one per full epoch, plus one if it fits the partial epoch."""
    keyed = docs.select(row_key("source"), F.struct("source").alias("origin"), "text")
    doc_sizes = checkpoint(map_texts(keyed, _count_words, "n_tokens long"))
    with_budgets = salted_join(
        doc_sizes, _allocate_source_budgets(doc_sizes, config), "origin"
    )

    row_hash = F.xxhash64("row_key", F.lit(config.seed))
    with_blocks = with_budgets.withColumns(
        {"turn": row_hash, "block": F.pmod(row_hash, F.col("blocks"))}
    )
    ranked = with_blocks.withColumn(
        "block_rank", _block_rank(F.col("whole_epochs"), config)
    )
    n_tokens = F.col("n_tokens")
    with_running_total = with_preceding_total(
        ranked, "origin", ["block_rank", "turn"], n_tokens, "spent"
    )
    within_budget = 2 * F.col("spent") + n_tokens <= 2 * F.col("remainder")
    copies = F.when(
        n_tokens > 0, F.col("whole_epochs") + within_budget.cast("long")
    ).otherwise(0)
    return with_running_total.withColumn("copies", copies)


def _allocate_source_budgets(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's weight and token budget, split into full epochs and a remainder."""
    n_blocks = F.ceil(F.count("*") / config.block_documents).alias("blocks")
    sources = checkpoint(
        doc_sizes.groupBy("origin").agg(F.sum("n_tokens").alias("tokens"), n_blocks)
    )
    # Safe to collect for any number of sources: T tokens give fewer than sqrt(2T) distinct sizes.
    size_histogram = (
        sources.filter(F.col("tokens") > 0)
        .groupBy("tokens")
        .count()
        .toArrow()
        .sort_by("tokens")
    )
    token_counts, source_counts = (
        column.to_numpy().astype(float) for column in size_histogram.columns
    )
    exponent = solve_exponent(token_counts, source_counts, config)

    raw_weight = F.when(F.col("tokens") > 0, F.pow("tokens", exponent)).otherwise(0.0)
    weight = raw_weight / max(float(token_counts**exponent @ source_counts), 1.0)
    budget = F.round(weight * config.budget * float(token_counts @ source_counts)).cast(
        "long"
    )
    tokens_per_epoch = F.greatest("tokens", F.lit(1))
    return sources.select(
        "origin",
        "blocks",
        F.lit(exponent).alias("exponent"),
        weight.alias("weight"),
        budget.alias("source_budget"),
        F.floor(budget / tokens_per_epoch).alias("whole_epochs"),
        (budget % tokens_per_epoch).alias("remainder"),
    )


def _block_rank(epoch: Column, config: MixtureConfig) -> Column:
    return F.xxhash64("origin", "block", epoch.cast("long"), F.lit(config.seed))


def _count_words(texts: list[bytes]) -> list[list[int]]:
    return [[len(text.split()) for text in texts]]
