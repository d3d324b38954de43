"""Test that quarantine validation and quality checks do not shuffle large tables."""

from holdfast import Extract, Warehouse
from holdfast.plans.quarantine import add_quarantine_reason
from holdfast.quality.rules import UniqueCheck
from tests.support import get_physical_plan, operators_to_first_exchange


def test_add_quarantine_reason_does_not_shuffle_activity(spark, small, spark_setting):
    spark_setting("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(
        add_quarantine_reason(Extract.read(spark, small), "activity")
    )
    assert "activity.parquet" in plan
    assert not list(operators_to_first_exchange(plan, "activity.parquet"))


def test_shared_periods_are_aggregated_and_checked_without_shuffle(spark, small):
    warehouse = Warehouse(spark, small).sharing_subscription_periods()
    unique_check = UniqueCheck(
        "subscription_periods", ("subscription_id", "period_index")
    )
    assert "Exchange" not in get_physical_plan(warehouse.subscription_summaries)
    assert "Exchange" not in get_physical_plan(
        unique_check.failing_rows(warehouse.table)
    )


def test_build_and_checks_reuse_materialised_periods(spark, small):
    warehouse = Warehouse(spark, small)
    build_files = (
        warehouse.sharing_subscription_periods().subscription_periods.inputFiles()
    )
    check_files = (
        warehouse.sharing_subscription_periods().subscription_periods.inputFiles()
    )
    assert build_files and sorted(check_files) == sorted(build_files)
