"""Test interval, sweep, join and graph operators against brute-force results on random rows."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from holdfast.operators import joins
from holdfast.operators.components import connected_components
from holdfast.operators.coverage import BLOCK_STEPS, get_covered_intervals
from holdfast.operators.intervals import (
    longest_per_start,
    merge_intervals,
    build_timeline,
)
from holdfast.operators.overlaps import count_overlaps, list_overlaps
from holdfast.operators.skew import HotKeys
from holdfast.operators.sweep import Span, count_open_by_step
from holdfast.operators.totals import sum_by_group, exact_median, ranked_histogram
from holdfast.session import create_small_df
from tests.support import hot_keys, get_physical_plan, collect_rows


@pytest.fixture(scope="module")
def intervals():
    """Generate random (key, start, end) tuples, including negative steps and duplicates."""
    rng = random.Random(5)
    starts = [(rng.randrange(25), rng.randrange(-150, 150)) for _ in range(300)]
    rows = [
        (key, start, start + rng.choice([0, 0, 1, 2, 5, 9, 20]))
        for key, start in starts
    ]
    return [*rows, *rows[:20], (25, -200, 200), (26, 0, BLOCK_STEPS - 1)]


def create_intervals_df(spark, intervals):
    return create_small_df(spark, intervals, "key int, start int, end int")


def covered_steps(intervals):
    steps = defaultdict(set)
    for key, start, end in intervals:
        steps[key].update(range(start, end + 1))
    return steps


def brute_force_merge(intervals, tolerance):
    """Merge pairs of same-key intervals within the gap tolerance until no such pair remains."""
    periods = set(intervals)
    while mergeable_pairs := [
        (a, b)
        for a, b in combinations(sorted(periods), 2)
        if a[0] == b[0] and b[1] <= a[2] + tolerance
    ]:
        periods -= {interval for pair in mergeable_pairs for interval in pair}
        periods |= {(a[0], a[1], max(a[2], b[2])) for a, b in mergeable_pairs}
    return sorted(periods)


@pytest.mark.parametrize("hot", [None, [], [3, 8]])
@pytest.mark.parametrize("tolerance", [0, 1, 7])
def test_merge_intervals_returns_periods_with_adjacent_bounds(
    spark, intervals, tolerance, hot
):
    periods_by_key, expected = defaultdict(list), []
    for key, start, end in brute_force_merge(intervals, tolerance):
        periods_by_key[key].append((start, end))
    for key, periods in periods_by_key.items():
        padded = [(None, None), *periods, (None, None)]
        for index, (start, end) in enumerate(periods, 1):
            bounds = padded[index - 1][1], padded[index + 1][0], periods[0][0]
            expected.append((key, index, start, end, *bounds))
    skewed_keys = None if hot is None else hot_keys(spark, "key", hot)
    merged_df = merge_intervals(
        create_intervals_df(spark, intervals), ["key"], tolerance, skewed_keys
    )
    assert collect_rows(merged_df) == expected


def test_hot_key_is_deduplicated_to_one_row_per_start(spark):
    start = F.col("id") % 100
    hot_key_df = spark.range(300_000).select(
        F.lit(1).alias("key"),
        start.alias("start"),
        (start + F.col("id") % 997).alias("end"),
    )
    assert longest_per_start(hot_key_df, ["key"]).count() == 100


@pytest.mark.parametrize("last", [-201, BLOCK_STEPS - 1, 100, 500])
def test_covered_intervals_include_each_step_exactly_once(spark, intervals, last):
    rows = collect_rows(
        get_covered_intervals(create_intervals_df(spark, intervals), ["key"], last)
    )
    actual = [(key, step) for key, start, end in rows for step in range(start, end + 1)]
    steps = covered_steps(intervals)
    assert actual == sorted(
        (key, step) for key in steps for step in steps[key] if step <= last
    )


@pytest.mark.parametrize(
    ("window", "tolerance"), [(1, 0), (12, 0), (1, 9), (4, 9), (12, 9)]
)
def test_sweep_counts_distinct_keys_in_a_trailing_window(
    spark, intervals, window, tolerance
):
    df = build_timeline(create_intervals_df(spark, intervals), ["key"])
    counts_df = count_open_by_step(
        df, (), {"n": Span.newly_covered(window, tolerance)}, first=-90, last=230
    )
    step_sets = covered_steps(brute_force_merge(intervals, tolerance)).values()
    assert collect_rows(counts_df) == [
        (
            step,
            sum(
                any(step - lag in steps for lag in range(window)) for steps in step_sets
            ),
        )
        for step in range(-90, 231)
    ]


def test_sweep_applies_weights_and_keeps_out_of_range_groups(spark):
    starts = [("a", 2, 5), (None, 3, 7), ("late", 9, 1)]
    df = create_small_df(spark, starts, "g string, at int, w int")
    counts_df = count_open_by_step(
        df, ["g"], {"n": Span.since(F.col("at"))}, first=2, last=3, weight="w"
    )
    assert collect_rows(counts_df) == [
        (None, 2, 0),
        (None, 3, 7),
        ("a", 2, 5),
        ("a", 3, 5),
        ("late", 2, 0),
        ("late", 3, 0),
    ]


def test_overlap_counts_and_pairs_match_brute_force(spark, intervals):
    def to_date(step):
        return date(1970, 1, 1) + timedelta(days=step)

    rows = [
        (key, i, to_date(start), to_date(end))
        for i, (key, start, end) in enumerate(intervals)
    ]
    periods_df = create_small_df(
        spark, rows, "key int, period_index int, start date, end date"
    )
    pairs = [
        (a[0], a[1], b[1], overlap_days)
        for a, b in combinations(rows, 2)
        if a[0] == b[0]
        and (overlap_days := (min(a[3], b[3]) - max(a[2], b[2])).days + 1) > 0
    ]
    assert collect_rows(list_overlaps(periods_df, "key")) == sorted(pairs)

    row_counts = Counter(row[0] for row in rows)
    pair_counts = Counter(pair[0] for pair in pairs)
    expected = sorted((key, row_counts[key], pair_counts[key]) for key in row_counts)
    assert collect_rows(count_overlaps(periods_df, "key")) == expected


def test_hot_key_overlaps_are_distributed_across_partitions(spark, spark_setting):
    spark_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    days, lengths = 700, 12
    start = F.date_add(F.lit(date(2020, 1, 1)), (F.col("id") % days).cast("int"))
    end = F.date_add(start, F.floor(F.col("id") / days).cast("int"))
    periods_df = spark.range(days * lengths).select(F.lit(1), "id", start, end)
    pairs_df = list_overlaps(
        periods_df.toDF("key", "period_index", "start", "end"), "key"
    )
    counts = [
        n
        for (n,) in collect_rows(
            pairs_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]
    covered_starts = sum(
        min(n, days - 1 - offset) for offset in range(days) for n in range(lengths)
    )
    assert sum(counts) == days * math.comb(lengths, 2) + covered_starts * lengths
    assert max(counts) < 0.3 * sum(counts)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with two hot keys, rare keys and nulls, and a lookup with one hot key."""
    bucket = F.col("id") % 3
    key = F.when(bucket < 2, bucket).when(F.col("id") % 50 != 0, F.col("id") % 40)
    lookup_df = spark.range(1, 30).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    return spark.range(300_000, numPartitions=32).withColumn("key", key), lookup_df


def test_probe_detects_only_hot_keys_per_column(skewed):
    df = skewed[0].withColumn("mostly_null", F.when(F.col("id") % 9 == 0, F.col("id")))
    hot_keys_by_column = HotKeys.probe_each(df, ["key", "id", "mostly_null"])
    assert collect_rows(hot_keys_by_column["key"].listed, "value") == [(0,), (1,)]
    assert collect_rows(hot_keys_by_column["mostly_null"].listed, "value") == [(None,)]
    assert not hot_keys_by_column["id"].exist


def test_all_hot_keys_are_detected_and_salted_regardless_of_count(spark, spark_setting):
    spark_setting("spark.sql.shuffle.partitions", "1000")
    df = spark.range(1500 * 40_000).select((F.col("id") % 1500).alias("key"))
    keys_df = spark.range(1500).toDF("key")
    salt_counts = dict(collect_rows(HotKeys.probe(df, "key").with_slices(keys_df)))
    assert len(salt_counts) == 1500 and min(salt_counts.values()) > 1


def test_only_hot_keys_are_preaggregated(spark):
    df = create_small_df(spark, [(None,), (1,), (2,)] * 2, "key int")
    combined_df = hot_keys(spark, "key", [1]).combine(
        df, lambda hot_df: hot_df.distinct()
    )
    assert [key for (key,) in collect_rows(combined_df)] == [None, None, 1, 2, 2]


def digest(df):
    return df.agg(F.count("*"), F.bit_xor(F.xxhash64(*sorted(df.columns)))).first()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    df, lookup_df = skewed
    assert digest(joins.salted_join(df, lookup_df, "key", how)) == digest(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(
    "columns", [["key", "id"], ["key"]], ids=["distinct rows", "copies"]
)
def test_salted_join_distributes_hot_key_across_partitions(
    skewed, spark_setting, columns
):
    spark_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df, lookup_df = skewed
    joined_df = joins.salted_join(df.select(*columns), lookup_df, "key")
    tasks_df = joined_df.withColumn("task", F.spark_partition_id())
    counts_df = tasks_df.groupBy("task").agg(
        F.count_if(F.col("key") == 1).alias("hot_rows")
    )
    hot_row_counts = [count for (count,) in collect_rows(counts_df, "hot_rows")]
    assert max(hot_row_counts) <= 0.5 * sum(hot_row_counts)


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="repeated lookup rows"):
        joins.salted_join(*skewed, "key", "full")


@pytest.mark.parametrize(("limit", "is_salted"), [(100, False), (10, True)])
def test_lookup_is_broadcast_only_below_row_limit(
    skewed, monkeypatch, limit, is_salted
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    df, lookup_df = skewed
    matched_df = joins.LookupTable(lookup_df, "key").matching(df)
    assert ("_slice" in get_physical_plan(matched_df)) == is_salted
    assert digest(matched_df) == digest(df.join(lookup_df, "key", "left_semi"))


def test_connected_components_handles_long_chains_cycles_and_stars(spark):
    nodes = random.Random(3).sample(range(-500, 500), 400)
    chain = nodes[:200]
    cycle = nodes[200:230]
    star = nodes[230:399]
    isolated = nodes[399]
    edges = [
        *zip(chain, chain[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
        *[(max(star), node) for node in star] * 2,
        (isolated, isolated),
    ]
    components_df = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint")
    )
    expected = [
        (node, min(component))
        for component in (chain, cycle, star)
        for node in component
    ]
    assert collect_rows(components_df) == sorted(expected)


def test_median_from_a_histogram_is_exact(spark):
    groups = {
        "one": [4],
        "even": [1, 1, 2, 9],
        "odd": [7, 1, 7, 3, 2],
        "tied": [5, 5, 5, 8],
    }
    df = create_small_df(
        spark, [(g, v) for g in groups for v in groups[g]], "g string, v bigint"
    )
    medians_df = ranked_histogram(df, ["g"], "v").groupBy("g").agg(exact_median("v"))
    assert dict(collect_rows(medians_df)) == {
        g: statistics.median(v) for g, v in groups.items()
    }


def test_sum_by_group_matches_null_groups_and_fills_with_zero(spark):
    left = create_small_df(spark, [(None, 1), ("x", 2)], "g string, a bigint")
    right = create_small_df(spark, [(None, 3), ("y", 4)], "g string, b bigint")
    assert collect_rows(sum_by_group([left, right], ["g"])) == [
        (None, 1, 3),
        ("x", 2, 0),
        ("y", 0, 4),
    ]


def test_large_lookup_prefilters_rows_before_shuffle(spark, monkeypatch):
    def salted_join_spy(df, *args):
        shuffled_row_counts.append(df.count())
        return salted_join(df, *args)

    shuffled_row_counts = []
    salted_join = joins.salted_join
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 500)
    monkeypatch.setattr(joins, "salted_join", salted_join_spy)
    lookup_df = spark.range(-10_000, 10_000, 20)
    matched_df = joins.LookupTable(lookup_df, "id").matching(
        spark.range(-10_000, 10_000)
    )
    assert collect_rows(matched_df) == collect_rows(lookup_df)
    assert shuffled_row_counts[0] < 2 * lookup_df.count()
