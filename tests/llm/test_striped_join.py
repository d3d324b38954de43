"""Test that the salted join matches a regular join and distributes a hot key evenly."""

import pytest
from pyspark.sql import functions as F

from holdfast.llm.groups import striped_join
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def sides(spark):
    """Return a skewed DataFrame and a lookup table with duplicate and unmatched join keys.

    Half of the skewed DataFrame's rows share one key, and some have a null key.
    """
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 5 > 0 THEN id % 100 END AS key"
    lookup_df = spark.range(90).selectExpr("nullif(id % 60, 7) AS key", "id AS value")
    return spark.range(4000).selectExpr("id", key_expr), lookup_df


@pytest.mark.parametrize("how", ["inner", "left"])
def test_matches_regular_join(sides, how):
    skewed_df, lookup_df = sides
    joined_df = striped_join(skewed_df, lookup_df, "key", "id", how)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(skewed_df.join(lookup_df, "key", how))
    )


@pytest.mark.parametrize("needs_all_keys", ["true", "false"])
def test_distributes_hot_key_evenly_across_partitions(
    sides, spark_setting, needs_all_keys
):
    spark_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark_setting("spark.sql.requireAllClusterKeysForCoPartition", needs_all_keys)
    counts_df = (
        striped_join(*sides, "key", "id", "left")
        .groupBy(F.spark_partition_id())
        .count()
    )
    partition_sizes = [size for _, size in counts_df.collect()]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.3 * min(
        partition_sizes
    )


def test_rejects_full_outer_join(sides):
    with pytest.raises(ValueError, match="inner or left"):
        striped_join(*sides, "key", "id", "full")
