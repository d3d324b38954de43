"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize documents for training.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes
the full output of the previous stage. All stages except the last preserve the input schema. Null
texts are treated as empty, rows with a null id are processed like any other, and empty input
produces empty output; see the operators' docstrings for details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm import bpe, exact_dedup, jaccard_join, mixing, quality_classifier
from holdfast.llm.corpus import checkpoint, in_fold, read_documents, read_labels
from holdfast.llm.queries import QUALITY_HOLD_OUT
from holdfast.session import passing_scratch, scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    doc_stats = checkpoint(quality_classifier.document_statistics(docs))
    labels = read_labels(spark, sf_dir).filter(~in_fold(*QUALITY_HOLD_OUT))
    model = quality_classifier.fit_quality_model(doc_stats, labels)
    return quality_classifier.drop_low_quality(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by shingle similarity, keeping the smallest id per connected component."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones; repeated documents keep their id."""
    return mixing.mix_sources(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and the decoded text's SHA-256 for each row."""
    encoded = bpe.encode(docs, bpe.Tokenizer.from_file(), decode_again=True)
    return encoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, passing data between them as Parquet.

    Outputs go to the shared scratch directory. A stage's intermediate data is released once its
    output is written.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        output_path = scratch_folder(spark, name)
        with passing_scratch():
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
