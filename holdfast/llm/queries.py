"""Queries that run each operator on the corpus in a folder and return one row per document.

Large operator outputs, such as token ids, are reported as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm import bpe, quality_classifier
from holdfast.llm.corpus import checkpoint, in_fold, read_documents, read_labels
from holdfast.llm.exact_dedup import find_exact_duplicates
from holdfast.llm.jaccard_join import find_near_duplicates
from holdfast.llm.language_model import score_documents
from holdfast.llm.line_frequency import evaluate_documents
from holdfast.llm.mixing import sample_mixture
from holdfast.llm.pii.examples import generate_synthetic_examples
from holdfast.llm.pii.patterns import BASE_KINDS
from holdfast.llm.pii.redaction import detect_pii, fit_span_model
from holdfast.llm.sharding import assign_shards, shard_of

NUM_SHARDS = 24
# (number of folds, index of the holdout fold)
QUALITY_HOLD_OUT = (4, 2)
LANGUAGE_MODEL_HOLD_OUT = (10, 0)

# DuckDB reference query for ``exact_copy_groups``.
EXACT_DUPLICATE_GROUPS_SQL = """
SELECT
  doc_id,
  max(doc_id) OVER copies AS keep_id,
  count(*) OVER copies AS group_size,
  doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept,
  sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def mixture_draws(spark: SparkSession, folder: str) -> DataFrame:
    """Sample as many tokens as the corpus has using smoothed source weights; one row per sample."""
    return sample_mixture(read_documents(spark, folder))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip each text through the tokenizer and hash the token ids and decoded bytes."""
    tokenizer = bpe.Tokenizer.from_file()
    encoded_df = bpe.encode(read_documents(spark, folder), tokenizer, decode_again=True)
    token_ids = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        F.sha2(token_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def line_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each document using its own metrics and the lines repeated within its source."""
    evaluated_df = evaluate_documents(read_documents(spark, folder))
    n_removed = F.size("removed_lines").cast("long")
    return evaluated_df.withColumn("n_removed_lines", n_removed).drop(
        "removed_lines", "row_key"
    )


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's shard among 24 equally weighted shards, and after adding a 25th."""
    manifest = assign_shards(read_documents(spark, folder), [1.0] * NUM_SHARDS)
    rebalanced_shard = shard_of(F.col("doc_id"), [1.0] * (NUM_SHARDS + 1))
    strategy = F.lit("key").alias("law")
    return manifest.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        rebalanced_shard.alias("grown_shard"),
    )


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates whose five-word shingles have a Jaccard similarity of at least 0.75.

    ``n_links`` is each document's number of direct matches; computing it is quadratic in the
    cluster size.
    """
    return find_near_duplicates(read_documents(spark, folder), count_links=True).drop(
        "row_key"
    )


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates and mark the document with the largest id in each group as kept."""
    return find_exact_duplicates(read_documents(spark, folder)).drop("row_key")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII in each text using the base patterns and the span classifier."""
    docs = read_documents(spark, folder)
    detected_df = detect_pii(docs, fit_span_model(generate_synthetic_examples(docs)))
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return detected_df.select(
        "doc_id",
        *[count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a quality classifier trained on 75% of the labels."""
    is_holdout = in_fold(*QUALITY_HOLD_OUT)
    statistics = checkpoint(
        quality_classifier.document_statistics(read_documents(spark, folder))
    )
    train_labels = read_labels(spark, folder).filter(~is_holdout)
    model = quality_classifier.fit_quality_model(statistics, train_labels)
    predicted = (F.col("score") >= quality_classifier.ACCEPT_THRESHOLD).cast("int")
    return quality_classifier.score_quality(statistics, model).select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted.alias("predicted")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each text with a hidden Markov model trained on 90% of the documents."""
    return score_documents(
        read_documents(spark, folder), in_fold(*LANGUAGE_MODEL_HOLD_OUT)
    )
