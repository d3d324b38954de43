"""Quality filters: strip per-host boilerplate lines and reject documents with too little text left.

A single pass over the texts computes metrics and line hashes. All later steps work on the hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from holdfast.llm.batches import map_texts
from holdfast.llm.corpus import checkpoint, row_key, unique_column_name, text_or_empty
from holdfast.llm.words import HashedWords
from holdfast.operators.joins import sort_merge_join, salted_join

SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes.
NON_WORD_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")
REPEAT_WINDOW = 8
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class LineRules:
    """Thresholds for removing boilerplate lines and rejecting documents.

    A line is removed if it occurs in more than ``max_documents`` of its host's documents,
    regardless of the host's size. A line of at most ``short_line_words`` words can repeat by
    chance, so it must also occur in more than ``max_host_share`` of them, or in more than
    ``max_short_line_documents``.

    A document fails the base checks if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated n-grams. It is also rejected if boilerplate
    removal leaves fewer than ``min_words_left`` words, or under ``min_percent_left`` of its words.
    """

    max_documents: int = 3
    max_host_share: float = 0.005
    min_words: int = 20
    max_repeat_percent: int = 30
    min_words_left: int = 10
    min_percent_left: int = 30
    short_line_words: int = 2
    max_short_line_documents: int = 100


def evaluate_documents(
    docs: DataFrame, rules: LineRules = LineRules(), host: str = "source"
) -> DataFrame:
    """Compute each row's ``METRIC_COLUMNS``, ``base_failed``, ``kept`` and ``removed_lines``.

    Lines are numbered from 0 and compared after normalising case, whitespace and digits. Blank
    lines are never removed. Identical texts count as one document, so exact duplicates aren't
    mistaken for boilerplate. Rows with a null ``host`` are grouped as a separate host.
    """
    keyed = docs.select("doc_id", row_key(host), F.xxhash64(host).alias("host"), "text")
    schema = ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    schema += ", lines array<struct<number: int, hash: long, words: long>>"
    metrics = map_texts(keyed, _compute_text_metrics, schema)
    metrics = checkpoint(
        metrics.withColumn("row_number", F.monotonically_increasing_id())
    )

    lines = metrics.select("row_number", "host", F.inline("lines"))
    lines = lines.select(
        "row_number", "number", "words", F.xxhash64("host", "hash").alias("line")
    )
    removed = salted_join(
        lines, _find_boilerplate_lines(metrics, rules), "line", "left_semi"
    )
    removed_per_doc = removed.groupBy("row_number").agg(
        F.sort_array(F.collect_list("number")).alias("numbers"),
        F.sum("words").alias("lost"),
    )

    n_words = F.col("n_words")
    n_words_left = n_words - F.coalesce("lost", F.lit(0))
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    too_few_words_left = (n_words_left < rules.min_words_left) | (
        100 * n_words_left < rules.min_percent_left * n_words
    )
    return sort_merge_join(metrics, removed_per_doc, "row_number", "left").select(
        "doc_id",
        *METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~too_few_words_left).alias("kept"),
        n_words_left.alias("n_words_left"),
        F.coalesce("numbers", F.array().cast("array<int>")).alias("removed_lines"),
        "row_key",
    )


def strip_boilerplate(
    docs: DataFrame, rules: LineRules = LineRules(), host: str = "source"
) -> DataFrame:
    """Return rows that pass :func:`evaluate_documents`, with boilerplate removed from ``text``."""
    key_col = unique_column_name(docs, "row_key")
    removed_col = unique_column_name(docs, "cut")
    accepted = evaluate_documents(docs, rules, host).filter("kept")
    removals = checkpoint(
        accepted.select("row_key", "removed_lines")
        .distinct()
        .toDF(key_col, removed_col)
    )
    joined = salted_join(docs.withColumn(key_col, row_key(host)), removals, key_col)
    lines = F.filter(
        F.split(text_or_empty(), "\n"), lambda _, i: ~F.array_contains(removed_col, i)
    )
    return joined.withColumn("text", F.array_join(lines, "\n")).drop(
        key_col, removed_col
    )


def _find_boilerplate_lines(metrics: DataFrame, rules: LineRules) -> DataFrame:
    """Return each ``line`` (a hash of host and content) above the document frequency limits."""
    lines = F.array_distinct(
        F.transform("lines", lambda line: line.dropFields("number"))
    )
    distinct_docs = checkpoint(
        metrics.select("host", "row_key.content", lines.alias("lines")).distinct()
    )
    host_counts = distinct_docs.groupBy("host").agg(F.count("*").alias("documents"))
    line_counts = (
        distinct_docs.select("host", F.inline("lines"))
        .groupBy("host", "hash", "words")
        .count()
    )
    frequent_lines = checkpoint(
        line_counts.filter(F.col("count") > rules.max_documents)
    )
    short_line_threshold = F.least(
        rules.max_host_share * F.col("documents"), F.lit(rules.max_short_line_documents)
    )
    is_boilerplate = (F.col("words") > rules.short_line_words) | (
        F.col("count") > short_line_threshold
    )
    boilerplate = salted_join(frequent_lines, host_counts, "host").filter(
        is_boilerplate
    )
    return boilerplate.select(F.xxhash64("host", "hash").alias("line"))


def _compute_text_metrics(texts: list[bytes]) -> list:
    words = HashedWords(texts)
    lines_per_text = [
        {i: line for i, line in enumerate(text.split(b"\n")) if line.strip()}
        for text in texts
    ]
    return [
        words.counts,
        [len(text.translate(None, NON_WORD_BYTES)) for text in texts],
        [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        [len(lines) - len(set(lines.values())) for lines in lines_per_text],
        [
            _count_repeated_words(ngram_hashes)
            for ngram_hashes in words.windows(REPEAT_WINDOW)
        ],
        [
            [(i, *_hash_and_length(line)) for i, line in lines.items()]
            for lines in lines_per_text
        ],
    ]


def _hash_and_length(line: bytes) -> tuple[int, int]:
    words = (
        line.decode(errors="replace").lower().encode().translate(DIGITS_TO_ZERO).split()
    )
    return xxh3_64_intdigest(b" ".join(words)) - 2**63, len(words)


def _count_repeated_words(ngram_hashes: np.ndarray) -> int:
    """Count the words covered by n-grams that occur more than once in the text."""
    sorted_hashes = np.sort(ngram_hashes)
    repeated = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(repeated):
        return 0
    starts = np.flatnonzero(np.isin(ngram_hashes, repeated))
    return REPEAT_WINDOW + int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum())
