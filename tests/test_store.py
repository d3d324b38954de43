"""Tests for table storage, catalog registration and scratch directories."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from holdfast.session import (
    BYTES_PER_PARTITION,
    SHUFFLE_PARTITIONS_KEY,
    tune_shuffle_partitions,
    materialise,
    passing_scratch,
    scratch_folder,
    get_shuffle_partitions,
    create_small_df,
)
from holdfast.sources import store as store_module
from holdfast.sources.buckets import BucketSpec
from holdfast.sources.catalog import ensure_database, register_table
from holdfast.sources.extract import read_table, stream_table
from holdfast.sources.files import SharedPath
from holdfast.sources.store import TableStore
from tests.support import (
    SimulatedCrash,
    get_physical_plan,
    collect_rows,
    crash_after_commit,
)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "a folder"))


def test_failed_write_preserves_previous_version(spark, store):
    store.replace("t", spark.range(3), {"made_from": "first"})
    failing_col = F.when(F.col("id") < 900, F.col("id")).otherwise(
        F.raise_error("lost executor")
    )
    with pytest.raises(Exception, match="lost executor"):
        store.replace(
            "t",
            spark.range(1000).select(failing_col.alias("id")),
            {"made_from": "second"},
        )
    assert collect_rows(store.read("t")) == [(0,), (1,), (2,)]
    assert store.holds("t", {"made_from": "first"})


def test_replacing_table_from_itself_preserves_existing_snapshot(spark, store):
    store.replace("t", spark.range(2))
    snapshot_df = store.read("t")
    store.replace("t", snapshot_df.selectExpr("id + 10 AS id"))
    assert collect_rows(store.read("t")) == [(10,), (11,)]
    assert collect_rows(snapshot_df) == [(0,), (1,)]


def test_appends_accumulate_without_rewriting_compacted_data(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "FAN_IN", 2)
    folders = []
    for start in (0, 1, 1, 1):
        store.append("t", spark.range(start, 2))
        folders.append(store.current("t").folders)
    assert collect_rows(store.read("t")) == [(0,), (1,), (1,), (1,), (1,)]
    assert list(map(len, folders)) == [1, 1, 2, 2] and folders[3][0] == folders[1][0]


def test_patches_replace_all_rows_per_key_and_compact_in_tiers(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "FAN_IN", 2)
    expected, folder_counts = {}, []
    for patch in [
        {1: "ab", 2: "c"},
        {1: "d", 3: "ef"},
        {3: "g"},
        {2: "hi"},
        {},
        {1: "j"},
    ]:
        rows = [(key, letter) for key, letters in patch.items() for letter in letters]
        store.patch(
            "t", create_small_df(spark, rows, "key int, letter string"), ["key"]
        )
        expected |= patch
        assert collect_rows(store.read("t")) == [
            (k, x) for k in sorted(expected) for x in expected[k]
        ]
        folder_counts.append(len(store.current("t").folders))
    assert folder_counts == [1, 1, 2, 1, 2, 2]
    assert collect_rows(store.read("t", keep=lambda df: df.filter("key = 1"))) == [
        (1, "j")
    ]


def test_multi_table_commit_is_atomic(spark, store):
    def commit_both(num_rows):
        store.commit({name: store.stage(name, spark.range(num_rows)) for name in "ab"})

    commit_both(1)
    with crash_after_commit("b", version=2), pytest.raises(SimulatedCrash):
        commit_both(2)
    assert [store.read(name).count() for name in "ab"] == [1, 1]
    assert store.superseded_folders() == []
    commit_both(3)
    assert [store.read(name).count() for name in "ab"] == [3, 3]
    superseded = store.superseded_folders()
    assert len(superseded) == 4 and store.location("a") not in superseded


def test_bucketed_table_is_plain_parquet_and_avoids_shuffle(spark, store):
    buckets = BucketSpec("id", 3)
    store.replace("t", buckets.align(spark.range(50)), buckets=buckets)
    assert collect_rows(spark.read.parquet(store.location("t"))) == collect_rows(
        spark.range(50)
    )
    counts_df = store.read("t").groupBy("id").count()
    assert "Exchange" not in get_physical_plan(counts_df) and counts_df.count() == 50
    assert not spark.catalog.listTables(pattern="holdfast_buckets*")


def test_reading_missing_table_raises_lookup_error(store):
    with pytest.raises(LookupError, match="no complete table"):
        store.read("absent")


def test_existing_commit_file_cannot_be_overwritten(spark, tmp_path):
    commit_file = SharedPath(spark, str(tmp_path / "1.json"))
    commit_file.create_text("first ✓")
    with pytest.raises(FileExistsError):
        commit_file.create_text("second")
    assert commit_file.read_text() == "first ✓"


def test_register_table_does_not_drop_managed_table(spark, tmp_path):
    ensure_database(spark, "someone_elses", str(tmp_path))
    spark.range(2).write.saveAsTable("someone_elses.t")
    with pytest.raises(ValueError, match="owns its data"):
        register_table(
            spark,
            "someone_elses",
            "t",
            location="",
            schema=spark.range(1).schema,
            description="",
        )
    assert spark.table("someone_elses.t").count() == 2


def test_shuffle_partitions_grow_with_input_unless_set_explicitly(spark):
    session = spark.newSession()
    tune_shuffle_partitions(session, BYTES_PER_PARTITION)
    assert session.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None
    for input_partitions, expected_partitions in [
        (5000, 5000),
        (9000, 9000),
        (7000, 9000),
    ]:
        tune_shuffle_partitions(session, input_partitions * BYTES_PER_PARTITION)
        assert get_shuffle_partitions(session) == expected_partitions
    session.conf.set(SHUFFLE_PARTITIONS_KEY, 300)
    tune_shuffle_partitions(session, 9500 * BYTES_PER_PARTITION)
    assert get_shuffle_partitions(session) == 300


@pytest.mark.parametrize("open_table", [read_table, stream_table])
def test_reading_table_tunes_shuffle_partitions(spark, small, monkeypatch, open_table):
    monkeypatch.setattr("holdfast.session.BYTES_PER_PARTITION", 1000)
    session = spark.newSession()
    open_table(session, small, "activity")
    assert (
        get_shuffle_partitions(session)
        == Path(small, "activity.parquet").stat().st_size // 1000
    )


def test_passing_scratch_deletes_only_files_created_in_its_scope(spark):
    def get_input_paths(df):
        return [Path(urlparse(file).path) for file in df.inputFiles()]

    outer_paths = get_input_paths(materialise(spark.range(3)))
    with passing_scratch():
        scoped_paths = get_input_paths(materialise(spark.range(3)))
        assert all(map(Path.exists, scoped_paths))
    assert all(map(Path.exists, outer_paths)) and not any(
        map(Path.exists, scoped_paths)
    )


def make_stub_session(master, settings):
    """Return a minimal SparkSession stub for resolving a scratch directory."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_scratch_folder_requires_shared_storage_on_cluster():
    cluster_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch_folder(cluster_session, "x").startswith("hdfs:///shared/holdfast-x-")
    assert "/holdfast-x-" in scratch_folder(make_stub_session("local[2]", {}), "x")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(make_stub_session("yarn", {}), "x")


def test_buckets_are_written_without_a_sort(spark, tmp_path):
    session = spark.newSession()
    buckets = BucketSpec("id", 4)
    buckets.write(buckets.align(session.range(100)), str(tmp_path / "t"))
    assert (
        int(session.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        > buckets.count
    )
    stored_df = buckets.read(session, session.range(1).schema, str(tmp_path / "t"))
    assert stored_df.count() == 100 and collect_rows(stored_df.filter("id = 7")) == [
        (7,)
    ]


def test_large_table_increases_partition_count_not_size(spark, small, monkeypatch):
    monkeypatch.setattr(SharedPath, "size", lambda path: 600 * 2**20)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    read_table(session, small, "activity")
    assert get_shuffle_partitions(session) == 100
    assert (
        int(session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes"))
        == 12 * 2**20
    )
    assert int(session.conf.get("spark.sql.files.maxPartitionBytes")) == 2**20
