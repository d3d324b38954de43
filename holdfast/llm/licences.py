"""Licence detection: match a file's notices to templates, or inherit the nearest licence file.

Notices and templates are sparse TF-IDF vectors of unigrams and bigrams, stored as rows, so cosine
similarity is a join on the term followed by a sum. Everything here is a DataFrame operation.
"""

from __future__ import annotations

import json
import operator
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.llm.corpus import checkpoint, text_or_empty
from holdfast.llm.groups import striped_join
from holdfast.llm.licence_templates import FALLBACK_LICENCE, TEMPLATES
from holdfast.operators.joins import sort_merge_join

LICENCE_FILE = (
    r"(?i)^(licen[cs]e|copying|unlicense)([-_][\w.-]*|\.(txt|md|rst|lesser))?$"
)
# A line or paragraph is part of a file's legal header if it contains one of these keywords.
LEGAL_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "permission",
    "redistribut",
    "warrant",
    "proprietary",
    "public domain",
    "creative commons",
    "cc by",
    "cc-by",
    "cc0",
)
# Words that are common to all licence notices and don't help identify the licence.
STOP_WORDS = (
    "a an and available code content distributed file identifier is it licence licenced license "
    "licensed of project released software spdx terms the this under v version work"
).split()
# A line without letters or digits, such as a bare comment marker, ends a paragraph.
PARAGRAPH_BREAK = r"\n[^\n\p{L}\p{N}]*\n"
# Don't split a sentence before a number, as in "v. 2.0".
SENTENCE_BREAK = r"(?<=[.!?;])\s+(?![\s\d])"
# A passage containing a template n-gram of this size is scored even without a legal keyword.
CUE_NGRAM_SIZE = 3
# Bounds the size of the broadcast term table, since templates have fewer terms than characters.
MAX_TEMPLATE_CHARACTERS = 2_000_000


def scan_licences(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_cosine: float = 0.6,
) -> DataFrame:
    """Detect the ``licence`` that applies to each row of ``doc_id``, ``path`` and ``text``.

    ``origin`` is 'own' if any passage of the text matches a template with at least ``min_cosine``
    similarity. It is 'inherited' if the licence instead comes from the nearest ancestor directory
    with a recognised licence file; ``licence_path`` is that file's path. Otherwise these columns
    and ``cosine`` are null.

    A passage is a line, paragraph or sentence that contains a legal keyword, a template n-gram, or
    an entire short template such as an identifier.

    Multiple matches are ranked by their dot product with the template, with ties going to the
    greatest licence name and then path. A row with a null path has no directory to inherit from.
    """
    texts = [
        (name, text.lower())
        for name, variants in templates.items()
        for text in (name, *variants)
    ]
    if sum(len(text) for _, text in texts) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"the templates may have {MAX_TEMPLATE_CHARACTERS} characters in all"
        )

    path_parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    is_licence_file = (
        F.try_element_at(path_parts, F.lit(-1)).rlike(LICENCE_FILE).eqNullSafe(True)
    )
    folder_parts = F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0)))
    parsed_files = files.select(
        "doc_id",
        "path",
        F.monotonically_increasing_id().alias("file"),
        F.array_join(folder_parts, "/").alias("folder"),
        is_licence_file.alias("is_licence_file"),
        _extract_passages(
            F.lower(text_or_empty()),
            is_licence_file,
            _build_template_ngram_pattern(texts),
        ).alias("passages"),
    )
    parsed_files = checkpoint(parsed_files)
    matches = _find_best_matches(parsed_files, texts, min_cosine)
    with_matches = checkpoint(
        sort_merge_join(parsed_files.drop("passages"), matches, "file", "left")
    )

    with_inherited = striped_join(
        with_matches,
        _find_nearest_licence_files(with_matches),
        "folder",
        "file",
        "left",
    )
    own, inherited = F.col("own"), F.col("inherited")
    origin = F.when(own.isNotNull(), "own").when(inherited.isNotNull(), "inherited")
    resolved_match = F.coalesce(own, inherited)
    return with_inherited.select(
        "doc_id",
        "path",
        resolved_match["licence"].alias("licence"),
        origin.alias("origin"),
        resolved_match["cosine"].alias("cosine"),
        resolved_match["path"].alias("licence_path"),
    )


def _build_template_ngram_pattern(texts: Sequence[tuple[str, str]]) -> str:
    """Build a regex for template n-grams of ``CUE_NGRAM_SIZE`` words, or whole shorter templates."""
    boundary = r"(?!(?<=\p{L})\p{L})"
    separator = (
        rf"{boundary}(?:\.0\b|[^\p{{L}}\d]|(?:{'|'.join(STOP_WORDS)}){boundary})*+"
    )
    continuations = defaultdict(set)
    for _, text in texts:
        tokens = re.findall(r"([^\W\d_]+|\d+(?:\.[1-9]\d*)?)(?:\.0\b)?", text)
        words = [word for word in tokens if word not in STOP_WORDS]
        # Require "under" before a one-word name, which may be an ordinary word (German "mit").
        words = ["under", *words] if len(words) == 1 else words
        for i in range(max(len(words) - CUE_NGRAM_SIZE + 1, bool(words))):
            first, *rest = words[i : i + CUE_NGRAM_SIZE]
            continuations[first, len(rest)].add(tuple(map(re.escape, rest)))

    # Group alternatives by first character so that the regex tries only a few at each word.
    by_initial = defaultdict(list)
    for (first, _), tails in continuations.items():
        alternations = [
            f"(?:{'|'.join(sorted(set(options)))})"
            for options in zip(*tails, strict=True)
        ]
        by_initial[first[0]].append(
            separator.join([re.escape(first[1:]), *alternations])
        )
    ngrams = "|".join(
        f"{initial}(?:{'|'.join(suffixes)})" for initial, suffixes in by_initial.items()
    )
    return rf"(?<!\p{{L}})(?:{ngrams or '(?!)'}){boundary}"


def _extract_passages(
    text: Column, is_licence_file: Column, ngram_pattern: str
) -> Column:
    """Extract candidate lines and paragraphs, their sentences, and the concatenated paragraphs.

    A candidate contains a legal keyword or matches ``ngram_pattern``. Every paragraph of a licence
    file is a candidate.
    """

    def has_legal_keyword(passage: Column) -> Column:
        return reduce(operator.or_, [passage.contains(word) for word in LEGAL_KEYWORDS])

    def is_candidate(passage: Column) -> Column:
        return has_legal_keyword(passage) | passage.rlike(ngram_pattern)

    def split_sentences(passages: Column) -> Column:
        return F.flatten(
            F.transform(passages, lambda passage: F.split(passage, SENTENCE_BREAK))
        )

    def split_passages(full_text: Column) -> Column:
        lines = F.filter(F.split(full_text, "\n"), is_candidate)
        paragraphs = F.split(full_text, PARAGRAPH_BREAK)
        header = F.filter(
            paragraphs, lambda paragraph: is_licence_file | is_candidate(paragraph)
        )
        # Also concatenate these separately, so an incidental n-gram match can't dilute a notice.
        legal_paragraphs = F.filter(
            paragraphs, lambda paragraph: is_licence_file | has_legal_keyword(paragraph)
        )
        concatenated = F.array(
            F.array_join(header, "\n"), F.array_join(legal_paragraphs, "\n")
        )
        sentences = F.concat(
            split_sentences(lines), F.filter(split_sentences(header), is_candidate)
        )
        return F.concat(lines, header, concatenated, sentences)

    # Wrap the text in an array so that it is lower-cased once, and split only if it is a candidate.
    candidates = F.filter(
        F.array(text), lambda full_text: is_licence_file | is_candidate(full_text)
    )
    return F.array_distinct(F.flatten(F.transform(candidates, split_passages)))


def _term_frequencies(rows: DataFrame) -> DataFrame:
    """Explode each lower-case ``passage`` into rows of ``term`` and log-scaled ``frequency``."""
    keys = rows.drop("passage").columns
    # Strip the trailing ".0" from version numbers so that "3" matches "3.0".
    words = F.regexp_extract_all(
        "passage", F.lit(r"(\p{L}+|\d+(?:\.[1-9]\d*)?)(?:\.0\b)?"), 1
    )
    tokenised = rows.select(
        *keys, F.filter(words, lambda word: ~word.isin(STOP_WORDS)).alias("words")
    )
    next_words = F.slice("words", 2, F.size("words"))
    bigrams = F.zip_with(
        "words",
        next_words,
        lambda word, next_word: F.concat(word, F.lit(" "), next_word),
    )
    terms = tokenised.select(
        *keys, F.explode(F.concat("words", F.array_compact(bigrams))).alias("term")
    )
    return terms.groupBy(*keys, "term").agg(
        (1 + F.log(F.count("*"))).alias("frequency")
    )


def _create_templates_df(
    spark: SparkSession, texts: Sequence[tuple[str, str]]
) -> DataFrame:
    """Create a DataFrame of ``template`` ID, ``licence`` and ``passage`` from one JSON literal."""
    pairs = F.from_json(F.lit(json.dumps(texts)), "array<array<string>>")
    rows = spark.range(1).select(F.posexplode(pairs).alias("template", "pair"))
    pair = F.col("pair")
    return rows.select("template", pair[0].alias("licence"), pair[1].alias("passage"))


def _find_best_matches(
    parsed_files: DataFrame, texts: Sequence[tuple[str, str]], min_cosine: float
) -> DataFrame:
    """Return each ``file`` that matches a template, with its best match in ``own``."""
    templates = _create_templates_df(parsed_files.sparkSession, texts)

    tf_idf = F.col("frequency") * (1 + F.log((1 + len(texts)) / (1 + F.col("holders"))))
    doc_frequency = F.count("*").over(Window.partitionBy("term"))
    norm = F.sqrt(F.sum(tf_idf**2).over(Window.partitionBy("template")))
    vectors = _term_frequencies(templates.coalesce(1)).withColumn(
        "holders", doc_frequency
    )
    postings = F.collect_list(F.struct("template", "licence", "unit")).alias("uses")
    inverted_index = (
        vectors.withColumn("unit", tf_idf / norm)
        .groupBy("term", "holders")
        .agg(postings)
    )

    # Repartition by file so passages are shuffled only once; every aggregation below is per file.
    passages = parsed_files.select(
        "file", "path", F.posexplode("passages").alias("number", "passage")
    )
    frequencies = _term_frequencies(passages.repartition("file"))
    terms = frequencies.join(F.broadcast(inverted_index), "term", "left").fillna(
        {"holders": 0}
    )
    # Drop out-of-vocabulary bigrams so that an unknown word is penalised only once.
    terms = terms.filter((F.col("holders") > 0) | ~F.col("term").contains(" "))
    # The extra row with a null template pairs the passage with itself, giving its squared norm.
    products = terms.select(
        "file",
        "path",
        "number",
        tf_idf.alias("weight"),
        F.inline_outer(F.array_append("uses", F.lit(None))),
    )
    product = F.col("weight") * F.coalesce("unit", "weight")
    dot_products = products.groupBy("file", "path", "number", "template", "licence")
    dot_products = dot_products.agg(F.sum(product).alias("shared"))
    squared_norm = F.max(F.when(F.col("template").isNull(), F.col("shared")))
    cosine = F.col("shared") / F.sqrt(
        squared_norm.over(Window.partitionBy("file", "number"))
    )
    scored = dot_products.withColumn("cosine", F.round(cosine, 9)).dropna(
        subset="template"
    )
    match = F.struct(
        (F.col("licence") != FALLBACK_LICENCE).alias("is_specific"),
        F.round("shared", 9).alias("shared"),
        "licence",
        "cosine",
        "path",
    )
    matches = scored.filter(F.col("cosine") >= min_cosine)
    return matches.groupBy("file").agg(F.max(match).alias("own"))


def _find_nearest_licence_files(files: DataFrame) -> DataFrame:
    """Return each ``folder``'s ``inherited`` match, from the nearest licence file in or above it."""
    licence_files = files.filter(F.col("is_licence_file") & F.col("own").isNotNull())
    folder_licences = licence_files.groupBy(F.col("folder").alias("ancestor")).agg(
        F.max("own").alias("grant")
    )
    folders = checkpoint(files.select("folder").dropna().distinct())
    depth = F.explode(F.sequence(F.lit(0), F.size(F.split("folder", "/")))).alias(
        "depth"
    )
    ancestor = F.call_function(
        "substring_index", F.col("folder"), F.lit("/"), F.col("depth")
    )
    ancestors = folders.select("folder", depth).withColumn("ancestor", ancestor)
    ancestor_licences = striped_join(ancestors, folder_licences, "ancestor", "folder")
    return ancestor_licences.groupBy("folder").agg(
        F.max_by("grant", "depth").alias("inherited")
    )
