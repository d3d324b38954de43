"""Test that streams match batch results regardless of arrival order, batching and restarts."""

import random
import re
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from holdfast import Extract, Params
from holdfast.definitions import build_definition_sql
from holdfast.reports import STREAMS
from holdfast.sources.store import TableStore
from holdfast.streaming import activations, activity, ingest
from holdfast.streaming.runner import MicroBatch, CheckpointMismatchError, TriggerConfig
from tests.odd_extract import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    collect_rows,
    spell,
    operators_to_first_exchange,
    crash_after_commit,
    crash_before_commit,
    write_extract,
    write_rows,
)

STREAM_SOURCES = {
    "stream_spell_ingest": ["activity_delta"],
    "stream_load_monitor": ["activity_delta"],
    "stream_customer_periods": ["activity"],
    "stream_monthly_active": ["activity"],
    "stream_new_activations": ["customers_delta", "activity_delta"],
}
NUM_FILES = 3


def expected_sql(name):
    return build_definition_sql(
        "customer_periods" if name == "stream_customer_periods" else name
    )


def write_source_files(
    folder: Path, streaming_tables: list[str], file_indices: range
) -> str:
    """Write the selected files of each streaming edge-case table, and any missing static tables."""
    for table, rows in generate_edge_case_tables().items():
        path = folder / f"{table}.parquet"
        if table in streaming_tables:
            path.mkdir(parents=True, exist_ok=True)
            random.Random(1).shuffle(rows)
            for index in file_indices:
                write_rows(
                    path / f"load-{index}.parquet", table, rows[index::NUM_FILES]
                )
        elif not path.exists():
            write_rows(path, table, rows)
    return str(folder)


@pytest.mark.parametrize("name", STREAMS)
def test_single_file_matches_batch_result_in_non_utc_time_zone(
    spark, small, spark_setting, name
):
    spark_setting("spark.sql.session.timeZone", "Pacific/Auckland")
    assert_matches_sql(STREAMS[name](spark, small), expected_sql(name), small)


@pytest.mark.parametrize(
    ("name", "stopped_table"),
    [
        ("stream_spell_ingest", ingest.OUTCOME_TABLES["accepted"]),
        ("stream_load_monitor", ingest.DAILY_LOADS),
        ("stream_customer_periods", activity.LIVE_PERIODS_TABLE),
        ("stream_monthly_active", activity.MONTHLY_ACTIVE_TABLE),
        ("stream_new_activations", activations.NEW_ACTIVATIONS_TABLE),
    ],
)
def test_processes_exactly_once_across_crashes_and_replays(
    spark, tmp_path, name, stopped_table
):
    def run_stream():
        return STREAMS[name](
            spark, source, str(tmp_path / "target"), TriggerConfig(files_per_batch=1)
        )

    source = write_source_files(
        tmp_path / "raw", STREAM_SOURCES[name], range(NUM_FILES - 1)
    )
    with crash_before_commit(stopped_table, version=2), pytest.raises(
        StreamingQueryException
    ):
        run_stream()
    with crash_after_commit(stopped_table, version=2), pytest.raises(
        StreamingQueryException
    ):
        run_stream()
    assert_matches_sql(run_stream(), expected_sql(name), source)

    write_source_files(
        tmp_path / "raw", STREAM_SOURCES[name], range(NUM_FILES - 1, NUM_FILES)
    )
    assert_matches_sql(run_stream(), expected_sql(name), source)

    without_checkpoint = tmp_path / "restored"
    shutil.copytree(
        tmp_path / "target", without_checkpoint, ignore=lambda *_: ["checkpoint"]
    )
    with pytest.raises(CheckpointMismatchError, match=stopped_table):
        STREAMS[name](spark, source, str(without_checkpoint))


@pytest.mark.parametrize(("stream", "number"), [("other", 5), ("same", 4), ("same", 7)])
def test_rejects_batch_from_other_stream_or_out_of_order(
    spark, tmp_path, stream, number
):
    store = TableStore(spark, str(tmp_path))
    df = spark.range(1)
    store.replace("t", df, {"stream": "same", "batch": 5})
    with pytest.raises(CheckpointMismatchError):
        MicroBatch(df, {"stream": stream, "batch": number}, store).is_new_to("t")


def test_micro_batch_cleans_up_scratch_directories(spark, odd, tmp_path, monkeypatch):
    def fake_scratch_folder(spark, purpose):
        scratch_dirs.append(tmp_path / f"scratch-{len(scratch_dirs)}")
        return str(scratch_dirs[-1])

    scratch_dirs = []
    monkeypatch.setattr("holdfast.session.scratch_folder", fake_scratch_folder)
    assert collect_rows(
        ingest.stream_load_monitor(spark, odd, str(tmp_path / "target"))
    )
    assert scratch_dirs and not any(map(Path.exists, scratch_dirs))


def test_small_batch_filters_customers_before_shuffle(spark, small, spark_setting):
    spark_setting("spark.sql.maxMetadataStringLength", "1000")
    months_df = spark.range(3).selectExpr("id AS customer_id", "650 AS month")
    plan = get_physical_plan(
        activity.count_customer_months(months_df, Extract.read(spark, small))
    )
    for table in ("customers.parquet", "acq_orders.parquet"):
        (operators,) = operators_to_first_exchange(plan, table)
        assert re.search("BroadcastHashJoin.*LeftSemi", operators)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_without_input_files_returns_empty_table(spark, tmp_path, name):
    source = write_source_files(tmp_path, STREAM_SOURCES[name], range(0))
    assert collect_rows(STREAMS[name](spark, source)) == []


def test_polling_stream_processes_new_files_until_stopped(spark, tmp_path):
    name = "stream_customer_periods"
    source = write_source_files(tmp_path, STREAM_SOURCES[name], range(1))
    pending_dir = write_source_files(
        tmp_path / "later", STREAM_SOURCES[name], range(1, NUM_FILES)
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            STREAMS[name], spark, source, None, TriggerConfig(poll_interval="1 second")
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            for file in Path(pending_dir, "activity.parquet").iterdir():
                (tmp_path / "activity.parquet" / file.name).hardlink_to(file)
            # The first call may return after a poll that started before the new files arrived.
            for _ in range(2):
                query.processAllAvailable()
        finally:
            query.stop()
        assert_matches_sql(future.result(), expected_sql(name), source)


def test_invalid_rows_are_written_only_to_quarantine(spark, odd, tmp_path):
    ingest.stream_spell_ingest(spark, odd, str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    for table, expected_valid in {
        "quarantined_spells": False,
        "accepted_spells": True,
    }.items():
        validity_df = store.read(table).selectExpr("(from_date <= to_date) IS TRUE")
        assert set(collect_rows(validity_df)) == {(expected_valid,)}


def test_restart_rejects_params_incompatible_with_state(spark, odd, tmp_path):
    activity.stream_customer_periods(spark, odd, str(tmp_path))
    with pytest.raises(ValueError, match="other parameters"):
        activity.stream_customer_periods(
            spark, odd, str(tmp_path), params=Params(gap_tolerance_days=1)
        )


def test_counted_months_state_has_one_row_per_customer(spark, tmp_path):
    spells = [spell(1, 10, "01-01", "03-20"), spell(1, 11, "06-01", "07-01")]
    source = write_extract(tmp_path, customers=[(1, "A")], activity=spells)
    store = TableStore(spark, str(tmp_path / "target"))
    counts = collect_rows(
        activity.stream_monthly_active(spark, source, store.root), "month", "mau"
    )
    assert [(month.month, mau) for month, mau in counts] == [
        (n, 1) for n in (1, 2, 3, 6, 7)
    ]
    assert store.read(activity.COUNTED_MONTHS_TABLE).count() == 1
