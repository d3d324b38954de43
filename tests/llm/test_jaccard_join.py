"""Tests for the token-group Jaccard join, checked against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from holdfast.llm import jaccard_join
from holdfast.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from holdfast.llm.queries import near_copy_components
from tests.llm.corpora import (
    create_docs_df,
    assert_columns_pass_through,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def brute_force_jaccard(rows, similarity=SimilarityConfig()):
    """Compare all pairs and return each row's ID, shingle count, component ID and link count."""
    width, shingle_sets = similarity.shingle_words, []
    for _, text, _ in rows:
        words = split_words(text, lower=True)
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[i : i + width]) for i in starts})
    components = [{i} for i in range(len(rows))]
    link_counts = Counter()
    for a, b in combinations(
        [i for i, row in enumerate(rows) if row[0] is not None], 2
    ):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= similarity.percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts.update([a, b])
            if components[a] is not components[b]:
                merged = components[a] | components[b]
                for member in merged:
                    components[member] = merged
    return [
        (
            row[0],
            len(shingle_sets[i]),
            min(rows[member][0] for member in components[i]),
            link_counts[i],
        )
        for i, row in enumerate(rows)
    ]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [
            f"new{rng.randrange(50)}"
        ] * rng.randrange(3)
    return words


def make_near_threshold_rows(seed):
    """Generate independent and chained edits, prefixes and templated texts.

    Many of the resulting pairs are close to the similarity threshold.
    """
    rng, texts = random.Random(seed), []
    for text_seed in range(12):
        words = generate_text(text_seed, rng.choice([12, 40, 90, 200])).split()
        texts += [apply_random_edits(rng, words, rng.randrange(7)) for _ in range(10)]
        texts += [
            words[: len(words) * percent // 100] for percent in (60, 74, 76, 78, 90)
        ]
        for _ in range(10):
            texts.append(words := apply_random_edits(rng, words, 2))
    template = generate_text("template", 80).split()
    texts += [template + generate_text(f"own{i}", i).split() for i in range(8, 40)]
    ids = rng.sample(range(-500, 500), len(texts))
    return [
        (doc_id, " ".join(words), None)
        for doc_id, words in zip(ids, texts, strict=True)
    ]


def test_components_and_link_counts_match_brute_force(spark, corpus, corpus_rows):
    expected = brute_force_jaccard(corpus_rows)
    assert_same_rows(collect_rows(near_copy_components(spark, corpus)), expected)


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(group_tokens=200), SimilarityConfig(2, 50, 300)]
)
def test_no_false_positives_or_negatives_near_threshold(spark, monkeypatch, similarity):
    monkeypatch.setattr(jaccard_join, "NEIGHBOURS", 1)
    boundary_rows = [(1001, "a b c d e f g h", None), (1002, "A b c d e f g", None)]
    rows = make_near_threshold_rows(similarity.percent) + boundary_rows
    result_df = find_near_duplicates(
        create_docs_df(spark, rows), similarity, count_links=True
    )
    assert_same_rows(
        collect_rows(result_df.drop("row_key")), brute_force_jaccard(rows, similarity)
    )


def test_matrix_finds_all_components_without_preclustering(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "NEIGHBOURS", 0)
    rows = make_near_threshold_rows(1)[:100]
    actual = collect_rows(
        find_near_duplicates(create_docs_df(spark, rows)).drop("row_key")
    )
    assert_same_rows(actual, [row[:3] for row in brute_force_jaccard(rows)])


def test_large_near_duplicate_cluster_opens_few_groups(spark, monkeypatch):
    def spy_open_groups(visits, *args):
        part_counts.extend(parts for (parts,) in collect_rows(visits, "parts"))
        return original_open_groups(visits, *args)

    part_counts = []
    original_open_groups = jaccard_join._open_groups
    monkeypatch.setattr(jaccard_join, "_open_groups", spy_open_groups)
    rng = random.Random(3)
    texts = [generate_text(3, 200).split()]
    for _ in range(3000):
        texts.append(apply_random_edits(rng, rng.choice(texts), 2))
    rows = [(i, " ".join(words), None) for i, words in enumerate(texts)]
    assert set(
        collect_rows(find_near_duplicates(create_docs_df(spark, rows)), "component_id")
    ) == {(0,)}
    assert sum(part_counts) < 5 * len(rows)


def test_min_hash_sort_avoids_skew_from_long_near_duplicates(spark, spark_setting):
    spark_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    is_long = F.col("id") < 100
    size = F.when(is_long, 20_000).otherwise(100)
    min_hash = F.when(is_long, 0).otherwise(F.xxhash64("id"))
    sets_df = spark.range(3000).select(
        F.col("id").alias("first_id"),
        F.col("id").alias("set_id"),
        size.alias("size"),
        F.sequence(F.lit(1), size).alias("tokens"),
        F.array_repeat(min_hash, jaccard_join.ORDERS * jaccard_join.MIN_HASHES).alias(
            "min_hashes"
        ),
    )
    by_partition = jaccard_join._sort_by_min_hashes(sets_df).groupBy(
        F.spark_partition_id()
    )
    token_counts = [
        count
        for _, count in collect_rows(by_partition.agg(F.sum(F.array_size("tokens"))))
    ]
    assert sum(token_counts) == jaccard_join.ORDERS * (100 * 20_000 + 2900 * 100)
    assert max(token_counts) < sum(token_counts) / 4


def test_owner_id_collisions_do_not_drop_links(spark, monkeypatch):
    def profile_with_collisions(*args):
        return original_profile(*args).withColumn("owner", F.lit(1).cast("long"))

    def count_with_collisions(docs_df, tokenize, all_tokens):
        return original_count(
            docs_df,
            lambda texts: [(1, tokens) for _, tokens in tokenize(texts)],
            all_tokens,
        )

    original_profile = jaccard_join._profile
    original_count = jaccard_join.count_own_tokens
    monkeypatch.setattr(jaccard_join, "_profile", profile_with_collisions)
    monkeypatch.setattr(jaccard_join, "count_own_tokens", count_with_collisions)
    docs_df = create_docs_df(
        spark,
        [
            (1, generate_text(1, 99), ""),
            (2, generate_text(1, 96), ""),
            (3, generate_text(3, 99), ""),
        ],
    )
    assert collect_rows(find_near_duplicates(docs_df), "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]


def test_keeps_one_row_per_component(spark):
    docs_df = create_docs_df(spark, make_edge_case_rows())
    rows = make_edge_case_rows()
    deduplicated = assert_columns_pass_through(drop_near_duplicates(docs_df), docs_df)
    assert Counter(deduplicated) == Counter(rows) - Counter(
        [rows[4], rows[9], rows[10]]
    )
