"""Test the physical plan properties required to run at scale."""

import re

import pytest

from holdfast import Warehouse
from holdfast.models.specs import MODELS
from holdfast.operators.skew import HotKeys
from holdfast.reports import REPORTS
from holdfast.sources.files import SharedPath
from tests.support import hot_keys, get_physical_plan, operators_to_first_exchange

METRICS = [name for name, report in REPORTS.items() if ".metrics." in report.__module__]
AUDITS = [name for name, report in REPORTS.items() if ".quality." in report.__module__]
HOT_ID = 77
FORBIDDEN_OPERATORS = re.compile("CartesianProduct|BroadcastNestedLoopJoin|EvalPython")


def assert_scalable_plan(df):
    """Assert the plan has no cross joins or Python UDFs and broadcasts only the hot key list."""
    plan = get_physical_plan(df)
    assert not FORBIDDEN_OPERATORS.search(plan)
    for broadcast in plan.split("BroadcastExchange")[1:]:
        assert "LocalTableScan" in broadcast.splitlines()[1]


@pytest.fixture
def as_if_skewed(monkeypatch):
    """Stub skew detection to always find a hot key, and return the recorded calls."""

    def fake_probe_each(df, keys):
        probe_calls.append(keys)
        return {key: hot_keys(df.sparkSession, key, [HOT_ID]) for key in keys}

    probe_calls = []
    monkeypatch.setattr(HotKeys, "probe_each", fake_probe_each)
    return probe_calls


@pytest.mark.parametrize("name", [*MODELS, *METRICS, *AUDITS])
def test_hot_keys_are_preaggregated_or_salted_before_shuffle(
    spark, small, spark_setting, as_if_skewed, name
):
    spark_setting("spark.sql.maxMetadataStringLength", "1000")
    df = (
        Warehouse(spark, small).derive(name)
        if name in MODELS
        else REPORTS[name](spark, small)
    )
    for subplan in operators_to_first_exchange(get_physical_plan(df), "activity"):
        excludes_hot_keys = re.search(
            "BroadcastHashJoin.*_hot_key_value.*LeftAnti", subplan
        )
        assert (
            excludes_hot_keys
            or "Aggregate" in subplan
            or "_slice" in subplan.splitlines()[-1]
        )


@pytest.fixture
def as_if_large(spark_setting):
    """Disable automatic broadcast joins so Spark plans as it would for large tables."""
    spark_setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.mark.parametrize("name", MODELS)
def test_model_plan_scales(spark, small, as_if_large, as_if_skewed, name):
    assert_scalable_plan(Warehouse(spark, small).derive(name))


@pytest.mark.parametrize("name", METRICS)
def test_metric_plan_scales(spark, small, as_if_large, as_if_skewed, name):
    assert_scalable_plan(REPORTS[name](spark, small))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("stg_activity", 0),
        ("customer_periods", 1),
        ("subscription_periods", 1),
        ("dim_customer", 3),
        ("fct_customer_month", 6),
    ],
)
def test_models_reuse_their_partitioning(spark, small, name, shuffles):
    assert (
        get_physical_plan(Warehouse(spark, small).derive(name)).count("Exchange ")
        == shuffles
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("customer_periods", 2), ("dim_customer", 4), ("fct_customer_month", 7)],
)
def test_hot_keys_add_one_shuffle(spark, small, as_if_skewed, name, shuffles):
    plan = get_physical_plan(Warehouse(spark, small).derive(name))
    assert plan.count("Exchange hashpartitioning") == shuffles


def test_skew_detection_runs_once_across_models_and_params(spark, small, as_if_skewed):
    warehouse = Warehouse(spark, small)
    for name in MODELS:
        warehouse.changed().derive(name)
    assert as_if_skewed == [["customer_id", "subscription_id"]]


def test_fact_table_is_exploded_after_last_shuffle(spark, small):
    plan = get_physical_plan(Warehouse(spark, small).derive("fct_customer_month"))
    assert (
        plan.index("Generate explode")
        < plan.index("SortMergeJoin")
        < plan.index("Exchange")
    )


@pytest.mark.parametrize(
    "name", ["kpis", "monthly_metrics", "retention_curve", "dau_last_90"]
)
def test_reports_without_groups_do_not_read_the_acquisition_table(spark, small, name):
    assert "taxonomy_business_category_group" not in get_physical_plan(
        REPORTS[name](spark, small)
    )


def test_scan_uses_date_predicate_pushdown_and_column_pruning(spark, small):
    plan = get_physical_plan(REPORTS["active_window_asof"](spark, small), "formatted")
    assert "GreaterThanOrEqual(to_date,2024-07-16)" in plan
    assert "ReadSchema: struct<customer_id:bigint,from_date:date,to_date:date>" in plan


@pytest.mark.parametrize(
    "name",
    [
        "subscription_periods",
        "dim_subscription",
        "fct_customer_month",
        "reconcile_mau",
        "subscription_count_mix",
        "gap_tolerance_sweep",
    ],
)
def test_shuffle_partitions_scale_with_extract_size(spark, small, monkeypatch, name):
    monkeypatch.setattr(SharedPath, "size", lambda path: 600 * 2**20)
    session = spark.newSession()
    df = (
        Warehouse(session, small).derive(name)
        if name in MODELS
        else REPORTS[name](session, small)
    )
    assert set(
        re.findall(r"Exchange hashpartitioning.*, (\d+)\), ", get_physical_plan(df))
    ) == {"100"}
