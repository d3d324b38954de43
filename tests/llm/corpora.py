"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.session import create_small_df

SYLLABLES = "ka lo mi ren ta vu és ño zi bar on the".split()
# Names that collide with intermediate and output columns of operators that pass columns through.
CONFLICTING_COLUMNS = (
    "row_key",
    "change",
    "utf8",
    "score",
    "cut",
    "clean",
    "kept",
    "Copies",
    "a.b",
)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = (
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        if lower
        else text or ""
    )
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def generate_text(seed: int | str, num_words: int) -> str:
    """Generate deterministic text from synthetic words, with up to three sentences per line."""
    rng, text = random.Random(seed), ""
    for i in range(1, num_words + 1):
        text += "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        text += ".\n" if i % 24 == 0 or i == num_words else ". " if i % 8 == 0 else " "
    return text.rstrip()


def make_edge_case_rows() -> list[tuple[int | None, str | None, str | None]]:
    """Return rows with nulls, empty or long texts, duplicates, extreme IDs and unusual spacing."""
    return [
        (1, None, "web"),
        (2, "", None),
        (3, " \t\r\n\v\f ", "web"),
        (4, "One", ""),
        (5, "one", "web"),
        (6, generate_text(6, 40_000), "books"),
        (7, "x" * 60_000, "web"),
        (8, "Ünï çödé no break 日本語 😀 \x00 \x1c\x85 İß <|endoftext|> it's", "web"),
        (9, generate_text(9, 60), "web"),
        (9, generate_text(9, 60), "web"),
        (10, generate_text(9, 60), None),
        (11, generate_text(11, 50), "news"),
        (11, generate_text(12, 50), "news"),
        (None, generate_text(13, 30), "web"),
        (None, None, None),
        (-(2**63), "a b c d e f g h " * 5, "web"),
        (2**63 - 1, "same line\nsame line\r\nsame line\n\n\n# | <b> 100%", "news"),
    ]


def create_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition (doc_id, text, source) DataFrame with extra conflicting columns."""
    docs_df = create_small_df(
        spark, rows, "doc_id long, text string, source string"
    ).repartition(3)
    return docs_df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def assert_columns_pass_through(
    result_df: DataFrame, docs_df: DataFrame
) -> list[tuple]:
    """Assert the schema and extra values are preserved, and return (doc_id, text, source) rows."""
    assert result_df.dtypes == docs_df.dtypes
    rows = result_df.collect()
    assert all(row[3:] == ("extra",) * len(CONFLICTING_COLUMNS) for row in rows)
    return [tuple(row[:3]) for row in rows]


def read_corpus_rows(corpus_dir: str, table: str = "documents") -> list[tuple]:
    """Read (doc_id, text, source) rows or (doc_id, quality) labels from a generated corpus."""
    columns = (
        ["doc_id", "text", "source"] if table == "documents" else ["doc_id", "quality"]
    )
    arrow_table = pq.read_table(Path(corpus_dir, f"{table}.parquet"), columns=columns)
    return [tuple(row.values()) for row in arrow_table.to_pylist()]
