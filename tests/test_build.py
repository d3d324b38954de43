"""Test full, partial, resumed and quality-gated builds."""

from pathlib import Path

import pytest

from holdfast import Params, Warehouse
from holdfast.definitions import build_definition_sql
from holdfast.models import publish
from holdfast.models.specs import MART_NAMES, MODELS
from holdfast.plans import audit, build
from holdfast.plans.build import QualityGate, build_warehouse
from holdfast.sources.catalog import get_description
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    get_physical_plan,
    collect_rows,
    run_sql,
    spell,
    crash_before_commit,
    write_extract,
    write_rows,
)

CLEAN_TABLES = {
    "customers": [(1, "Valdoria"), (2, "Ostrevany")],
    "acq_orders": [(1, "Allergy")],
    "activity": [spell(1, 10, "05-01", "06-15"), spell(2, 20, "07-01", "08-20")],
}


def get_table_versions(warehouse):
    commits = {name: warehouse.store.current(name) for name in MART_NAMES}
    return {name: commit.version for name, commit in commits.items() if commit}


@pytest.mark.parametrize("name", MART_NAMES)
def test_marts_match_sql_definitions_and_have_catalog_metadata(spark, built, odd, name):
    table = f"{built.database}.{name}"
    assert_matches_sql(spark.table(table), build_definition_sql(name), odd)
    assert spark.catalog.getTable(table).description == MODELS[name].description
    parquet_df = spark.read.parquet(built.store.location(name))
    assert get_description(parquet_df) == MODELS[name].description
    catalog_columns = {
        c.name: (c.dataType, c.description) for c in spark.catalog.listColumns(table)
    }
    assert catalog_columns == MODELS[name].columns


def test_views_have_descriptions(spark, odd):
    publish.stg_activity(spark, odd)
    model = MODELS["stg_activity"]
    assert get_description(spark.table(model.name)) == model.description
    columns = spark.catalog.listColumns(model.name)
    assert {c.name: (c.dataType, c.description) for c in columns} == model.columns


def test_full_rebuild_replaces_all_tables_and_partial_rebuild_only_selected(
    spark, small, tmp_path
):
    target = str(tmp_path)
    for _ in range(2):
        models_df = build.build_marts(spark, small, target)
        assert_matches_sql(models_df, build_definition_sql("build_marts"), small)
    warehouse = Warehouse(spark, small, target=target)
    assert get_table_versions(warehouse) == dict.fromkeys(MART_NAMES, 2)

    daily_df = build.rebuild_daily_window_60(spark, small, target)
    assert_matches_sql(daily_df, build_definition_sql("rebuild_daily_window_60"), small)
    assert get_table_versions(warehouse) == dict.fromkeys(MART_NAMES, 2) | {
        "active_users_daily": 3
    }
    columns = spark.catalog.listColumns(f"{warehouse.database}.active_users_daily")
    assert all(column.description for column in columns)
    assert not warehouse.is_stored("active_users_daily")


def test_rebuilt_mart_reads_stored_dimensions(built):
    warehouse = built.changed(params=Params(active_window_days=60))
    input_files = " ".join(warehouse.derive("active_users_daily").inputFiles())
    assert "/dim_customer/" in input_files and "/dim_subscription/" in input_files
    assert (
        "customers.parquet" not in input_files
        and "acq_orders.parquet" not in input_files
    )


def test_interrupted_build_resumes_without_rewriting_committed_marts(
    spark, odd, tmp_path
):
    target = str(tmp_path)
    with crash_before_commit("fct_customer_month"), pytest.raises(SimulatedCrash):
        build.build_marts(spark, odd, target)
    warehouse = Warehouse(spark, odd, target=target)
    assert list(tmp_path.glob("fct_customer_month/v*/*.parquet"))
    assert not warehouse.is_stored("fct_customer_month")

    actions = dict(
        collect_rows(build.resume_build(spark, odd, target), "model", "action")
    )
    rebuilt = {"fct_customer_month": "built", "cohort_retention": "built"}
    assert actions == dict.fromkeys(MART_NAMES, "kept") | rebuilt
    assert_matches_sql(
        warehouse.table("fct_customer_month"),
        build_definition_sql("fct_customer_month"),
        odd,
    )
    assert (
        collect_rows(build.resume_build(spark, odd, target), "action")
        == [("kept",)] * 5
    )
    assert get_table_versions(warehouse) == dict.fromkeys(MART_NAMES, 1)


def test_parameter_change_invalidates_only_dependent_marts(built):
    def get_up_to_date_marts(**overrides):
        warehouse = built.changed(params=Params(**overrides))
        return [name for name in MART_NAMES if warehouse.is_stored(name)]

    assert get_up_to_date_marts(gap_tolerance_days=1) == []
    assert get_up_to_date_marts(snapshot_date=built.params.window_start) == [
        "dim_customer"
    ]
    assert get_up_to_date_marts(active_window_days=60) == list(MART_NAMES[:-1])


def test_quality_gates_match_sql_definition(spark, odd):
    assert_matches_sql(
        build.build_gated(spark, odd), build_definition_sql("build_gated"), odd
    )


def test_failed_mart_is_written_and_only_downstream_marts_are_skipped(spark, tmp_path):
    source = write_extract(tmp_path / "raw", **CLEAN_TABLES)
    target = str(tmp_path / "marts")
    clean_report = build_warehouse(
        Warehouse(spark, source, target=target), gate=QualityGate.STRICT
    )
    assert not clean_report.failed and {node.status for node in clean_report.nodes} == {
        "passed"
    }

    dirty_activity = [
        *CLEAN_TABLES["activity"],
        spell(3, 30, "07-01", "07-02"),
        spell(1, 10, None, None),
    ]
    write_rows(Path(source, "activity.parquet"), "activity", dirty_activity)
    warehouse = Warehouse(spark, source, target=target)
    assert not warehouse.is_stored("dim_customer")
    report = build_warehouse(warehouse, gate=QualityGate.LENIENT)
    assert report.failed
    assert {
        node.name: node.status for node in report.nodes if node.status != "passed"
    } == {
        "activity": "warned",
        "dim_subscription": "failed",
        "active_users_daily": "skipped",
    }
    assert get_table_versions(warehouse) == dict.fromkeys(MART_NAMES, 2) | {
        "active_users_daily": 1
    }


def test_fact_table_partitioned_by_month_supports_partition_pruning(spark, tmp_path):
    source = write_extract(tmp_path, **CLEAN_TABLES)
    warehouse = Warehouse(
        spark, source, partition_by={"fct_customer_month": ["calendar_month"]}
    )
    fact_df = publish.fct_customer_month(spark, warehouse)
    assert_matches_sql(fact_df, build_definition_sql("fct_customer_month"), source)
    table_df = spark.table(f"{warehouse.database}.fct_customer_month")
    july_df = table_df.filter("calendar_month = DATE '2024-07-01'")
    assert (
        july_df.count() == 2
        and "PartitionFilters: [isnotnull(calendar_month" in get_physical_plan(july_df)
    )


def test_rejects_unknown_model(built):
    with pytest.raises(ValueError, match="dim_custmer"):
        build_warehouse(built, ["dim_custmer"])


@pytest.mark.parametrize("extract", ["odd", "empty"])
def test_catalog_lists_every_column_with_row_and_null_counts(
    spark, request, built, extract
):
    extract_dir = request.getfixturevalue(extract)
    expected = []
    for name in MART_NAMES:
        columns, rows = run_sql(build_definition_sql(name), extract_dir)
        for i, column in enumerate(columns):
            null_count = sum(row[i] is None for row in rows)
            expected.append(
                (name, column, *MODELS[name].columns[column], len(rows), null_count)
            )
    catalog_df = audit.mart_catalog(
        spark, extract_dir, built.target if extract == "odd" else None
    )
    assert collect_rows(catalog_df) == sorted(expected) and len(expected) == 49
