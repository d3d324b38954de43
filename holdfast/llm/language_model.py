"""Score texts with a hidden Markov language model trained on the corpus itself.

Tokens are the words, with A-Z lower-cased, plus an end-of-sequence (EOS) token. The word count
table grows with the corpus and is never collected to the driver. States emit *symbols*: one per
frequent word, one for EOS, and one shared by all rare words. A rare word's probability within that
symbol depends on its count and its per-state weight (``leans``). The weights come from each word's
expected counts, which vocabulary shards aggregate and send back to the text blocks containing the
word. Every training word thus has its own probability in every state, while the data sent to all
tasks has a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import map_texts, slices
from holdfast.llm.corpus import checkpoint, text_or_empty
from holdfast.llm.hmm import (
    SHRINKAGE,
    HiddenMarkovModel,
    scatter_add_rows,
    cache_block_slices,
)
from holdfast.llm.word_blocks import (
    BlockLayout,
    MessageStore,
    lookup_word_values,
    make_total_message,
    unpack_messages,
)
from holdfast.llm.words import HashedWords, distinct, factorise_hashes
from holdfast.operators.joins import sort_merge_join
from holdfast.operators.totals import union_all

# Pseudocount added to every known token, and used as the count of an unknown token.
SMOOTHING = 0.1

_WORKING_COLUMNS = ("row_number", "block", "wave", "symbols", "other_words")
# Messages hold 32-bit floats, so counts are encoded as two digits in this base to stay exact.
_COUNT_BASE = 2**24


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and number of Baum-Welch passes over the training texts.

    Long texts are split into sequences of ``span_tokens`` for training, but not for scoring.
    Emissions for the ``frequent_words`` are sent to every task; those for rare words are joined.
    """

    states: int = 8
    frequent_words: int = 2**15
    passes: int = 5
    span_tokens: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if self.frequent_words > 2**16 - 2:
            raise ValueError("symbols are stored in 16 bits")


@dataclass(frozen=True)
class Vocabulary:
    """The ``counts`` of all training words, and their mapping to symbols.

    Symbols are numbered in order: the ``frequent`` words, EOS, then the rare-word symbol.
    ``masses`` holds their smoothed counts, and ``total`` is the smoothed count of all tokens,
    including one unknown token.
    """

    counts: DataFrame
    frequent: pa.Array
    masses: np.ndarray
    tokens: int
    total: float
    layout: BlockLayout

    @classmethod
    def count(cls, docs: DataFrame, frequent_words: int) -> Vocabulary:
        texts = docs.select(text_or_empty().cast("binary").alias("text"))
        partial_counts = texts.mapInArrow(_count_words, "word long, count long")
        counts = checkpoint(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        vocab_size, num_words = counts.agg(
            F.count("*"), F.coalesce(F.sum("count"), F.lit(0))
        ).first()
        # A word must occur at least twice to be informative about the states.
        repeated = counts.filter(F.col("count") >= 2)
        top_words = (
            repeated.orderBy(F.desc("count"), "word").limit(frequent_words).toArrow()
        )
        top_counts = top_words["count"].to_numpy()
        num_docs = docs.count()
        rare_mass = (
            num_words - top_counts.sum() + SMOOTHING * (vocab_size - len(top_words))
        )
        total = num_words + num_docs + SMOOTHING * (vocab_size + bool(num_docs) + 1)
        masses = np.append(top_counts, [num_docs, rare_mass]) + SMOOTHING
        layout = BlockLayout.fitting(num_words + num_docs, num_docs)
        return cls(
            counts,
            top_words["word"].combine_chunks(),
            masses,
            num_words + num_docs,
            total,
            layout,
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with its ``symbols`` and its rare-word hashes, ``other_words``."""
        schema = "symbols binary, other_words binary"
        encoded = map_texts(docs, partial(_encode, self.frequent), schema)
        encoded = encoded.withColumn("row_number", F.monotonically_increasing_id())
        return checkpoint(self.layout.place(encoded))


@dataclass(frozen=True)
class WordStateWeights:
    """A word's state distribution, shrunk toward the prior ``usual`` and divided by ``mean``."""

    usual: np.ndarray
    mean: np.ndarray

    def of(self, state_counts: np.ndarray) -> np.ndarray:
        """Return each word's per-state probability multipliers, all 1 if its counts are zero."""
        factors = state_counts.astype(float)
        counts = _row_sums(factors)
        factors += SHRINKAGE * self.usual
        factors /= (counts + SHRINKAGE)[:, None].dot(self.mean[None])
        factors[counts == 0] = 1
        return factors


@dataclass(frozen=True)
class LanguageModel:
    """An HMM over symbols (``chain``) and the per-state weights of rare words (``leans``).

    ``uses`` holds one message per shard, containing its words' expected counts by state.
    """

    chain: HiddenMarkovModel
    leans: WordStateWeights | None
    uses: DataFrame


def score_documents(
    docs: DataFrame, held_out: Column, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on the rows that aren't ``held_out`` and compute every row's log10 probability.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (seen in training), the number of
    ``train_tokens``, the unigram ``base_score`` and the model's ``score``. A text without words is
    just an EOS token, duplicate rows each count in training, and a null ``held_out`` is false.
    With no training data, every token is unknown and ``base_score`` is 0.
    """
    flagged = docs.select("doc_id", held_out.eqNullSafe(True).alias("held_out"), "text")
    vocabulary = Vocabulary.count(
        flagged.filter(~F.col("held_out")), config.frequent_words
    )
    encoded = vocabulary.encode(flagged)
    model = train_model(encoded.filter(~F.col("held_out")), vocabulary, config)
    return score_encoded(encoded, vocabulary, model)


def train_model(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    config: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train with Baum-Welch, re-estimating from the blocks' summed expected counts in each pass."""
    states = config.states
    masses = vocabulary.masses
    layout = vocabulary.layout
    hmm = HiddenMarkovModel.random(masses, states, config.seed)
    leans = None
    texts = encoded.select(*_WORKING_COLUMNS)
    shard_counts = MessageStore(encoded.sparkSession)
    empty_df = shard_counts.read()
    for passes_left in reversed(range(config.passes)):
        e_step = partial(_expected_counts, hmm, leans, config.span_tokens, layout)
        block_counts = layout.exchange("block", texts, shard_counts, e_step)
        counts = block_counts.take_total(hmm.size).reshape(-1, states)
        prior = (counts[-1] + SHRINKAGE) / (counts[-1] + SHRINKAGE).sum()
        aggregate_counts = partial(
            _aggregate_state_counts, prior, layout, passes_left == 0
        )
        shard_counts = layout.exchange(
            "shard", empty_df, block_counts, aggregate_counts
        )
        state_totals = shard_counts.take_total(states)
        leans = (
            WordStateWeights(prior, state_totals / state_totals.sum())
            if state_totals.any()
            else None
        )
        hmm = hmm.re_estimated(counts, masses)
    return LanguageModel(hmm, leans, shard_counts.read())


def score_encoded(
    encoded: DataFrame, vocabulary: Vocabulary, model: LanguageModel
) -> DataFrame:
    """Score rows encoded by :meth:`Vocabulary.encode`, which may come from another corpus."""
    layout = vocabulary.layout
    texts = encoded.select(*_WORKING_COLUMNS)
    request_counts = partial(_request_word_counts, layout)
    serve_counts = partial(_serve_word_counts, layout, len(model.chain.initial))
    requests = layout.exchange(
        "block",
        texts.drop("symbols"),
        MessageStore(encoded.sparkSession),
        request_counts,
    )
    word_stats = union_all([model.uses, layout.place_words(vocabulary.counts)])
    responses = layout.exchange("shard", word_stats, requests, serve_counts)
    score_block = partial(
        _score_symbols, model.chain, model.leans, vocabulary.masses, vocabulary.total
    )
    schema = (
        "row_number long, n_tokens long, unknown long, base_score double, score double"
    )
    scores = (
        layout.exchange("block", texts, responses, score_block, schema)
        .read()
        .drop("wave")
    )
    num_unknown = F.col("unknown") + int(not vocabulary.tokens)
    return sort_merge_join(encoded, scores, "row_number").select(
        *encoded.drop(*_WORKING_COLUMNS).columns,
        "n_tokens",
        (F.col("n_tokens") - num_unknown).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slices(batch, "text"):
            hashes = HashedWords(chunk["text"].to_pylist(), lower=True).hashes
            words, counts = np.unique(hashes.view(np.int64), return_counts=True)
            yield pa.record_batch({"word": words, "count": counts})


def _encode(frequent: pa.Array, texts: list[bytes]) -> list:
    words = HashedWords(texts, lower=True)
    eos_id = len(frequent)
    rare_id = len(frequent) + 1
    hashes = words.hashes.view(np.int64)
    eos_bytes = np.uint16(eos_id).tobytes()
    symbols = (
        pc.index_in(hashes, frequent).fill_null(rare_id).to_numpy().astype(np.uint16)
    )
    spans = [slice(*bounds) for bounds in pairwise(words.offsets.tolist())]
    return [
        [symbols[span].tobytes() + eos_bytes for span in spans],
        [hashes[span][symbols[span] == rare_id].tobytes() for span in spans],
    ]


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    return matrix.dot(np.ones(matrix.shape[1]))


def _sum_weighted_state_distributions(
    state_counts: np.ndarray, usual: np.ndarray
) -> np.ndarray:
    """Sum the words' state distributions, weighting each word by its smoothed count."""
    state_counts = state_counts.astype(float)
    counts = _row_sums(state_counts)
    weights = (counts + SMOOTHING) / (counts + SHRINKAGE)
    return weights.dot(state_counts) + weights.sum() * SHRINKAGE * usual


def _get_rare_words(texts: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(texts["other_words"].to_pylist()), np.int64)


def _expand_rare_words(
    model: HiddenMarkovModel,
    leans: WordStateWeights | None,
    block: pa.Table,
    state_counts: np.ndarray,
) -> tuple[HiddenMarkovModel, np.ndarray, Iterator[list[np.ndarray]]]:
    """Assign each rare word in a block its own symbol.

    Returns the expanded model, the sorted rare words, and the re-encoded texts in chunks.
    """
    words, word_indices = factorise_hashes(_get_rare_words(block))
    num_shared, states = model.emissions.shape
    emissions = np.empty((num_shared + len(words), states))
    emissions[:num_shared], rare_emissions = model.emissions, emissions[num_shared:]
    for chunk in cache_block_slices(len(words)):
        rare_emissions[chunk] = model.emissions[-1] * (
            leans.of(state_counts[chunk]) if leans else 1
        )

    def iter_text_chunks() -> Iterator[list[np.ndarray]]:
        offset = 0
        for batch in block.select(["symbols"]).combine_chunks().to_batches():
            for chunk in slices(batch, "symbols"):
                packed_texts = chunk["symbols"].to_pylist()
                symbols = np.frombuffer(b"".join(packed_texts), np.uint16).astype(
                    np.int32
                )
                rare_positions = np.flatnonzero(symbols == num_shared - 1)
                symbols[rare_positions] = (
                    num_shared + word_indices[offset : offset + len(rare_positions)]
                )
                offset += len(rare_positions)
                bounds = accumulate(
                    (len(text) // 2 for text in packed_texts), initial=0
                )
                yield [symbols[start:stop] for start, stop in pairwise(bounds)]

    return replace(model, emissions=emissions), words, iter_text_chunks()


def _expected_counts(
    model: HiddenMarkovModel,
    leans: WordStateWeights | None,
    span: int,
    layout: BlockLayout,
    block: pa.Table,
    answers: pa.Table,
) -> list[dict]:
    """Run the E-step on a block, emitting the HMM's counts and per-shard rare-word counts."""
    _, state_counts = unpack_messages(answers, len(model.initial))
    expanded_model, words, chunks = _expand_rare_words(
        model, leans, block, state_counts
    )
    counts = np.zeros(expanded_model.size).reshape(-1, len(model.initial))
    for texts in chunks:
        spans = [
            text[start : start + span]
            for text in texts
            for start in range(0, len(text), span)
        ]
        expanded_model.add_expected_counts(spans, counts)
    model_counts, rare_counts = np.split(counts, [len(counts) - len(words)])
    model_counts[-1] += np.ones(len(words)).dot(rare_counts)
    return [
        make_total_message(model_counts),
        *layout.to_shards(block["block"][0].as_py(), words, rare_counts),
    ]


def _aggregate_state_counts(
    usual: np.ndarray,
    layout: BlockLayout,
    is_last: bool,
    _: pa.Table,
    parcels: pa.Table,
) -> list[dict]:
    """Sum a shard's expected counts by word and send them back to the blocks.

    On the last pass, store them in a single message for the shard instead.
    """
    hashes, partial_counts = unpack_messages(parcels, len(usual))
    words, word_indices = factorise_hashes(hashes)
    state_counts = np.zeros((len(words), len(usual)))
    scatter_add_rows(state_counts, word_indices, partial_counts)
    state_counts = state_counts.astype(np.float32)
    total_message = make_total_message(
        sum(
            _sum_weighted_state_distributions(state_counts[chunk], usual)
            for chunk in cache_block_slices(len(state_counts))
        )
    )
    if is_last:
        return [
            total_message,
            layout.for_shard(parcels["shard"][0].as_py(), words, state_counts),
        ]
    return [total_message, *layout.answers(parcels, word_indices, state_counts)]


def _request_word_counts(
    layout: BlockLayout, block: pa.Table, _: pa.Table
) -> list[dict]:
    return layout.to_shards(
        block["block"][0].as_py(), distinct(_get_rare_words(block)), np.empty(0)
    )


def _serve_word_counts(
    layout: BlockLayout, states: int, shard: pa.Table, asked: pa.Table
) -> list[dict]:
    """Look up each requested word's expected counts by state and its training count.

    Expected counts come from the shard's message, and training counts from its remaining rows.
    """
    words, word_indices = factorise_hashes(unpack_messages(asked, states)[0])
    state_counts = lookup_word_values(
        words, *unpack_messages(shard.filter(pc.is_null(shard["word"])), states)
    )
    count_table = shard.select(["word", "count"]).drop_null().sort_by("word")
    digits = np.column_stack(np.divmod(count_table["count"].to_numpy(), _COUNT_BASE))
    counts = lookup_word_values(words, count_table["word"].to_numpy(), digits)
    return layout.answers(
        asked, word_indices, np.hstack([state_counts, counts], dtype=np.float32)
    )


def _score_symbols(
    model: HiddenMarkovModel,
    leans: WordStateWeights | None,
    masses: np.ndarray,
    total: float,
    block: pa.Table,
    answers: pa.Table,
) -> list[dict]:
    # Batch texts of similar length, since a chunk takes one step per token of its longest text.
    sorted_block = block.take(pc.sort_indices(pc.binary_length(block["symbols"])))
    state_counts, digits = np.hsplit(
        unpack_messages(answers, len(model.initial) + 2)[1], [-2]
    )
    expanded_model, _, chunks = _expand_rare_words(
        model, leans, sorted_block, state_counts
    )
    # Split the rare-word symbol's probability among rare words in proportion to their counts.
    counts = digits.dot([_COUNT_BASE, 1.0])
    pad_width = (len(masses), 0)
    rare_log_probs = np.pad(np.log10((counts + SMOOTHING) / masses[-1]), pad_width)
    unigram_log_probs = (
        np.pad(np.log10(masses / total), (0, len(counts)), mode="edge") + rare_log_probs
    )
    is_unknown = np.pad(counts == 0, pad_width)
    scores = [
        {
            "n_tokens": len(text),
            "unknown": np.count_nonzero(is_unknown.take(text)),
            "base_score": unigram_log_probs.take(text).sum(),
            "score": log_likelihood + rare_log_probs.take(text).sum(),
        }
        for texts in chunks
        for text, log_likelihood in zip(
            texts, expanded_model.log10_likelihoods(texts), strict=True
        )
    ]
    rows = sorted_block.select(["row_number", "wave"]).to_pylist()
    return [row | score for row, score in zip(rows, scores, strict=True)]
