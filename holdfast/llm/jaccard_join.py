"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

The index follows Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (VLDB
2021). A token is the 64-bit hash of a shingle.

1. Deduplicate documents by token set. Prune sets that have too many exclusive tokens (found in no
   other set) to reach the similarity threshold.
2. Partition the sets. Sort by min-hashes to bring similar sets together, merge matching neighbours
   into a *cluster* (the ``family`` column), and split each cluster into *groups* of bounded size.
3. Build the matrix, which stores the union of each group's tokens.
4. Query the matrix with each set. Its overlap with a group's union is an upper bound on its overlap
   with every member. Prefix filtering limits this check to the groups found through the query's
   rarest tokens, since no other group can contain a match.
5. For each group whose bound meets the threshold, compare the query with every member.

A cluster is already connected, so a query skips its own. This keeps the cost linear for large
clusters of near duplicates. Partitioning quality affects only performance, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from holdfast.llm.batches import to_list_array, map_texts
from holdfast.llm.corpus import checkpoint, row_key, replicate_documents
from holdfast.llm.groups import striped_join, with_group_totals
from holdfast.llm.own_tokens import OwnedTokens, count_own_tokens
from holdfast.llm.words import HashedWords, distinct, window_hashes
from holdfast.operators.components import connected_components
from holdfast.operators.joins import LookupTable, sort_merge_join, salted_join
from holdfast.operators.skew import HotKeys

# Number of sort orders, min-hashes per sort key, and preceding sets to compare each set with.
ORDERS, MIN_HASHES, NEIGHBOURS = 3, 8, 32
# To balance range partitions, a set gets one padding row per this many tokens.
TOKENS_PER_ROW = 512
# The prefilter samples this multiple of the exclusive-token fraction needed to prune a set.
FILTER_MARGIN = 4 / 3

Count = Column | int


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents on shingles of ``shingle_words`` words.

    Two sets match if their Jaccard similarity is at least ``percent``. ``group_tokens`` is the
    approximate total number of tokens per group.
    """

    shingle_words: int = 5
    percent: int = 75
    group_tokens: int = 2**15

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("need shingle_words >= 1 and 0 < percent <= 100")

    def token_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's sorted distinct tokens. A text with too few words is one shingle."""
        words = HashedWords(texts, lower=True)
        pairs = zip(words.windows(self.shingle_words), words.windows(1), strict=True)
        shingles = (
            ngrams if len(ngrams) else window_hashes(unigrams, len(unigrams) or 1)
            for ngrams, unigrams in pairs
        )
        return [distinct(hashes.view(np.int64)) for hashes in shingles]

    def reaches(self, overlap: Count, size: Count, other_size: Count) -> Column | bool:
        """Return whether two sets sharing ``overlap`` tokens meet the similarity threshold."""
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Return each row's ``n_shingles`` and ``component_id``, the smallest id in its component.

    ``count_links`` adds ``n_links``, the number of other rows that each row matches. Queries must
    then also search their own cluster, which is quadratic in the cluster size.

    A-Z is lower-cased. A row with no words or a null id matches nothing and forms its own
    component. Rows that share an id are matched independently.
    """
    keyed = docs.select(row_key(), "text")
    has_id = F.col("row_key.doc_id").isNotNull()
    is_eligible = has_id & (F.col("size") > 0)
    profiles = _profile(keyed, similarity)
    profiles = checkpoint(
        profiles.withColumn("row_number", F.monotonically_increasing_id())
    )
    distinct_sets = profiles.filter(is_eligible).groupBy("digest", "owner", "size")
    distinct_sets = distinct_sets.agg(
        F.min("row_key").alias("row_key"), F.count("*").alias("copies")
    )
    distinct_sets = checkpoint(
        distinct_sets.withColumn("first_id", F.col("row_key.doc_id"))
    )

    sets = _filter_candidate_sets(keyed.filter(has_id), distinct_sets, similarity)
    matrix = _build_token_group_matrix(
        sets, _precluster_sets(sets, similarity), similarity
    )
    matches = _open_groups(
        _find_candidate_clusters(matrix, similarity), matrix, similarity
    )

    cluster_edges = checkpoint(
        matches.filter("has_partner").select("home", "founder").distinct()
    )
    components = connected_components(cluster_edges).toDF("founder", "component")
    members = matrix.select("founder", F.explode("members.digest").alias("digest"))
    members = striped_join(members, components, "founder", "digest", "left")
    set_results = sort_merge_join(distinct_sets, members, "digest", "left")
    component_id = F.coalesce("component.first_id", "founder.first_id", "first_id")
    output_columns = {"component_id": (component_id, F.col("row_key.doc_id"))}
    if count_links:
        set_results = sort_merge_join(
            set_results, _count_links(matches, matrix, similarity), "digest", "left"
        )
        output_columns["n_links"] = (
            F.col("copies") - 1 + F.coalesce("links", F.lit(0)),
            F.lit(0),
        )

    set_results = set_results.select(
        "digest", *[expr.alias(name) for name, (expr, _) in output_columns.items()]
    )
    return striped_join(profiles, set_results, "digest", "row_number", "left").select(
        "row_key.doc_id",
        F.col("size").alias("n_shingles"),
        *[
            F.when(is_eligible, F.col(name)).otherwise(default).alias(name)
            for name, (_, default) in output_columns.items()
        ],
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep a single copy of the row with the smallest id in each connected component."""
    should_keep = F.max(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return replicate_documents(
        docs, row_key(), find_near_duplicates(docs, similarity), should_keep
    )


def _profile(keyed: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's set ``size``, ``digest`` and ``owner``, a short hash for the prefilter."""

    def profile_texts(texts: list[bytes]) -> list[list]:
        sets = similarity.token_sets(texts)
        return [
            list(map(func, sets)) for func in (len, xxh3_128_digest, _hash_token_set)
        ]

    return map_texts(keyed, profile_texts, "size long, digest binary, owner long")


def _hash_token_set(tokens: np.ndarray) -> int:
    return xxh3_64_intdigest(tokens) - 2**63


def _sieve(
    keyed: DataFrame, distinct_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Prefilter ``distinct_sets``, dropping sets with too many exclusive tokens to have a match.

    Only tokens in the lower part of the hash range are counted. An unmatched set may therefore
    pass and be processed like any other, but a set with a match is never dropped. Sets whose
    ``owner`` hashes collide are always kept, as their counts are inconclusive.
    """
    sample_fraction = min(FILTER_MARGIN * (100 - similarity.percent) / 100, 1)
    max_hash = min(int(sample_fraction * 2**64), 2**64 - 1) - 2**63

    def sample_tokens(texts: list[bytes]) -> list[OwnedTokens]:
        sets = similarity.token_sets(texts)
        return [
            (_hash_token_set(tokens), tokens[tokens <= max_hash]) for tokens in sets
        ]

    total_tokens = (
        distinct_sets.agg(F.sum(F.col("size") * F.col("copies"))).first()[0] or 0
    )
    exclusive_counts = count_own_tokens(
        keyed, sample_tokens, int(sample_fraction * total_tokens)
    )
    max_overlap = F.col("size") - F.coalesce("own", F.lit(0))
    has_collision = F.count("*").over(Window.partitionBy("owner")) > 1
    is_candidate = (
        similarity.reaches(max_overlap, F.col("size"), max_overlap) | has_collision
    )
    flagged = sort_merge_join(
        distinct_sets, exclusive_counts, "owner", "left"
    ).withColumn("may_link", is_candidate)
    return checkpoint(flagged.filter("may_link").drop("owner", "own", "may_link"))


def _filter_candidate_sets(
    keyed: DataFrame, distinct_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per set that passes the prefilter, with a ``set_id`` and its ``tokens``."""
    candidates = _sieve(keyed, distinct_sets, similarity)
    candidate_docs = (
        LookupTable(candidates, "row_key").join(keyed, "inner").drop("row_key")
    )

    def compute_features(texts: list[bytes]) -> list[pa.ListArray]:
        sets = similarity.token_sets(texts)
        return [
            to_list_array(sets),
            to_list_array([_min_hashes(tokens) for tokens in sets]),
        ]

    sets = map_texts(
        candidate_docs.distinct(),
        compute_features,
        "tokens array<long>, min_hashes array<long>",
    )
    return checkpoint(sets.withColumn("set_id", F.monotonically_increasing_id()))


def _min_hashes(tokens: np.ndarray) -> np.ndarray:
    """Return the first token at or after each evenly spaced point on the hash ring."""
    points = np.arange(ORDERS * MIN_HASHES, dtype=np.uint64) * (
        2**64 // (ORDERS * MIN_HASHES)
    )
    return tokens[np.searchsorted(tokens, points.view(np.int64)) % len(tokens)]


def _precluster_sets(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Map each ``set_id`` that matches a neighbour to its cluster's lowest-id set, ``founder``."""
    sorted_sets = _sort_by_min_hashes(sets)
    schema = sorted_sets.select("node", F.col("node").alias("root")).schema
    node_roots = sorted_sets.mapInArrow(partial(_link_neighbours, similarity), schema)
    edges = checkpoint(node_roots.filter(F.col("node") != F.col("root")))
    return connected_components(edges).select(
        "node.set_id", F.col("component").alias("founder")
    )


def _sort_by_min_hashes(sets: DataFrame) -> DataFrame:
    """Sort the sets once per sort order, in range partitions with similar token counts.

    Spark balances partitions by row count, which would send all near duplicates of a very long text
    to one task. To avoid that skew, large sets are weighted with padding rows of null ``tokens``.
    """
    keys = [
        F.slice("min_hashes", 1 + order * MIN_HASHES, MIN_HASHES)
        for order in range(ORDERS)
    ]
    row_index = F.explode(F.sequence(F.lit(0), F.floor(F.col("size") / TOKENS_PER_ROW)))
    entries = sets.withColumn("row", row_index).select(
        F.posexplode(F.array(*keys)).alias("order", "key"),
        F.struct("first_id", "set_id").alias("node"),
        F.when(F.col("row") == 0, F.col("tokens")).alias("tokens"),
    )
    # The hash tiebreaker splits a hot key evenly across partitions, differently in each sort order.
    sort_columns = ["order", "key", F.xxhash64("order", "node")]
    return entries.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)


def _link_neighbours(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge matching neighbours in each sorted batch with union-find and yield each set's root."""

    def find_root(i: int) -> int:
        while parents[i] != i:
            parents[i] = parents[parents[i]]
            i = parents[i]
        return i

    def is_match(left: np.ndarray, right: np.ndarray) -> bool:
        overlap = np.count_nonzero(right[np.searchsorted(right[:-1], left)] == left)
        return similarity.reaches(overlap, len(left), len(right))

    for batch in filter(len, map(pa.RecordBatch.drop_null, batches)):
        sets = [tokens.values.to_numpy() for tokens in batch["tokens"]]
        nodes = [tuple(node.values()) for node in batch["node"].to_pylist()]
        keys, parents = batch["key"].to_pylist(), list(range(len(batch)))
        for i, tokens in enumerate(sets):
            for j in reversed(range(max(i - NEIGHBOURS, 0), i)):
                if keys[j][0] != keys[i][0]:
                    break
                if find_root(j) != find_root(i) and is_match(tokens, sets[j]):
                    root, child = sorted(
                        (find_root(j), find_root(i)), key=nodes.__getitem__
                    )
                    parents[child] = root
        roots = batch["node"].take([find_root(i) for i in range(len(batch))])
        yield pa.record_batch({"node": batch["node"], "root": roots})


def _build_token_group_matrix(
    sets: DataFrame, clusters: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build one row per ``group`` with its token ``union``, ``smallest`` size and ``members``."""
    cluster_root = F.coalesce("founder", F.struct("first_id", "set_id")).alias(
        "founder"
    )
    clustered = sort_merge_join(sets, clusters, "set_id", "left").select(
        "set_id", "size", cluster_root
    )
    size_agg = F.sum, F.col("size")
    with_totals = with_group_totals(
        checkpoint(clustered), "founder", "set_id", weight=size_agg
    )
    num_groups = F.ceil(F.col("weight") / similarity.group_tokens)
    group_index = F.pmod(F.xxhash64("set_id"), num_groups)
    assignments = with_totals.select(
        "set_id", "founder", num_groups.alias("parts"), group_index.alias("part")
    )

    member = F.struct("set_id", "digest", "copies", "size", "tokens")
    groups = sort_merge_join(sets, assignments, "set_id").groupBy(
        "founder", "parts", "part"
    )
    matrix = groups.agg(F.collect_list(member).alias("members")).select(
        F.struct(F.col("founder.set_id").alias("family"), "part").alias("group"),
        "founder",
        "parts",
        F.array_distinct(F.flatten("members.tokens")).alias("union"),
        F.array_min("members.size").alias("smallest"),
        "members",
    )
    return checkpoint(matrix)


def _find_candidate_clusters(
    matrix: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each query with the other clusters that may contain a match no larger than itself.

    Uses prefix and positional filtering. With tokens ordered rarest first, two matching sets must
    each have enough tokens left, from their first shared token on, to reach the required overlap.
    Boilerplate sorts last, so it produces no candidates unless it makes up most of both documents.
    """
    members = matrix.select("group.family", "parts", F.inline("members"))
    tokens = members.select("set_id", "family", F.explode("tokens").alias("token"))
    token_stats = tokens.groupBy("token").agg(
        F.count("*").alias("holders"),
        (F.min("family") != F.max("family")).alias("is_shared"),
    )
    shared_tokens = checkpoint(
        token_stats.filter("is_shared").select("token", "holders")
    )

    by_frequency = F.sort_array(F.collect_list(F.struct("holders", "token")))[
        "token"
    ].alias("shared")
    sorted_tokens = (
        salted_join(tokens.drop("family"), shared_tokens, "token")
        .groupBy("set_id")
        .agg(by_frequency)
    )
    with_sizes = sort_merge_join(
        sorted_tokens, members.select("set_id", "family", "parts", "size"), "set_id"
    )
    size, remaining = F.col("size"), F.col("rest")
    min_overlap = F.floor((similarity.percent * size + 99) / 100)
    prefix_length = F.greatest(F.size("shared") - min_overlap + 1, F.lit(0)).cast("int")
    prefix_tokens = with_sizes.select(
        "set_id",
        "family",
        "parts",
        "size",
        F.size("shared").cast("long").alias("rest"),
        F.posexplode(F.slice("shared", F.lit(1), prefix_length)).alias(
            "skipped", "token"
        ),
    )
    prefix_tokens = checkpoint(
        prefix_tokens.withColumn("rest", remaining - F.col("skipped"))
    )

    # The largest query size for which an overlap of ``remaining`` still meets the threshold.
    max_query_size = (
        F.floor((100 + similarity.percent) * remaining / similarity.percent) - size
    )
    entries = prefix_tokens.filter(max_query_size >= size).groupBy(
        "token", "family", "parts"
    )
    index = entries.agg(
        F.min("size").alias("smallest"), F.max(max_query_size).alias("largest")
    )
    queries = prefix_tokens.select(
        "token", "set_id", "size", "rest", F.col("family").alias("home")
    )
    candidates = salted_join(queries, index, "token").filter(
        (F.col("home") != F.col("family"))
        & size.between(F.col("smallest"), F.col("largest"))
        & similarity.reaches(remaining, size, F.col("smallest"))
    )
    return candidates.select("set_id", "family", "parts").distinct()


def _open_groups(
    visits: DataFrame, matrix: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find each query's matches (``partners``) in groups whose overlap bound meets the threshold.

    ``visits`` lists the clusters to search for each query.
    """
    exploded = visits.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    query_groups = checkpoint(
        exploded.select("set_id", F.struct("family", "part").alias("group"))
    )
    queries = matrix.select(F.col("founder").alias("home"), F.inline("members"))
    hot_keys = HotKeys.probe(query_groups, "group")
    pairs = salted_join(
        salted_join(query_groups, queries, "set_id"), matrix, "group", hot=hot_keys
    )

    def count_overlap(tokens: Column) -> Column:
        return F.size(F.array_intersect(tokens, "tokens")).cast("long")

    def is_match(member: Column) -> Column:
        return similarity.reaches(count_overlap(member["tokens"]), size, member["size"])

    size = F.col("size")
    max_overlap = count_overlap(F.col("union"))
    candidates = pairs.filter(similarity.reaches(max_overlap, size, F.col("smallest")))
    match_columns = {
        "partners": F.filter("members", is_match),
        "has_partner": F.exists("members", is_match),
    }
    matches = candidates.withColumns(match_columns)
    return matches.select("digest", "copies", "size", "home", "founder", *match_columns)


def _count_links(
    cross_cluster_matches: DataFrame, matrix: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count the matching rows from other sets for each ``digest``, as ``links``."""
    own_clusters = matrix.select(
        F.explode("members.set_id").alias("set_id"), "group.family", "parts"
    )
    other_sets = F.filter(
        "partners", lambda partner: partner["digest"] != F.col("digest")
    )
    row_count = F.aggregate(
        other_sets["copies"], F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    intra_cluster_counts = _open_groups(own_clusters, matrix, similarity).select(
        "digest", row_count.alias("links")
    )

    # A cross-cluster match is only guaranteed to be found from its larger set, so count it there.
    pairs = cross_cluster_matches.withColumn("partner", F.explode("partners"))
    unique_pairs = pairs.filter(
        F.struct("partner.size", "partner.digest") < F.struct("size", "digest")
    )
    endpoints = F.array(
        F.struct("digest", "partner.copies"), F.struct("partner.digest", "copies")
    )
    grouped = intra_cluster_counts.union(
        unique_pairs.select(F.inline(endpoints))
    ).groupBy("digest")
    return grouped.agg(F.sum("links").alias("links"))
