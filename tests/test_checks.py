"""Test data quality checks: failure counts on built models and detection of each violation type."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from holdfast import Warehouse
from holdfast.definitions import build_definition_sql
from holdfast.plans import audit
from holdfast.quality.checks import check_table, run_checks
from holdfast.quality.rules import CHECKS
from holdfast.session import materialise
from tests.support import assert_matches_sql, day, collect_rows, run_sql


def test_failure_counts_match_sql_definition(spark, built, odd):
    assert len(CHECKS) == 58
    results_df = audit.check_results(spark, odd, built.target)
    assert_matches_sql(results_df, build_definition_sql("check_results"), odd)


def test_reports_one_row_per_failure(spark, built, odd):
    failing_rows = collect_rows(audit.check_failures(spark, odd, built.target))
    _, counts = run_sql(build_definition_sql("check_results"), odd)
    assert Counter(row[:3] for row in failing_rows) == {
        row[:3]: row[3] for row in counts if row[3]
    }
    orphans = [json.loads(row[3]) for row in failing_rows if row[1] == "relationships"]
    assert {"customer_id": -6, "subscription_id": 9100} in orphans


def test_run_fails_only_if_selected_table_fails(built):
    assert not run_checks(built, ["stg_activity", "cohort_retention"]).failed
    report = run_checks(built, ["customers"])
    assert report.failed
    failing_df = report.failing_rows("customers", "not_null", "customer_country")
    assert set(collect_rows(failing_df, "customer_country")) == {(None,)}


def test_checks_require_built_warehouse(spark, odd, tmp_path):
    with pytest.raises(LookupError, match="dim_customer"):
        run_checks(Warehouse(spark, odd, target=str(tmp_path)))


# Each case deliberately corrupts a valid model by appending a modified copy of its first row.
@pytest.mark.parametrize(
    ("table", "altered", "expected"),
    [
        ("fct_customer_month", {}, {("unique", "")}),
        ("fct_customer_month", {"calendar_month": day("01-02")}, set()),
        (
            "fct_customer_month",
            {"calendar_month": None},
            {("not_null", "calendar_month")},
        ),
        (
            "fct_customer_month",
            {"customer_id": 999, "months_since_acquisition": -1},
            {("accepted_range", "months_since_acquisition")},
        ),
        (
            "cohort_retention",
            {"tenure": -1, "retained_total": 0, "total_retention": 1.5},
            {("total_ge_survival", ""), ("accepted_range", "total_retention")},
        ),
        ("active_users_daily", {}, {("unique", "")}),
        ("customer_periods", {"period_index": 99}, {("no_overlap", "")}),
        ("subscription_periods", {"period_index": 99}, {("no_overlap", "")}),
    ],
)
def test_corrupted_model_fails_expected_checks(built, table, altered, expected):
    valid_df = materialise(built.table(table))
    first_row_df = valid_df.orderBy(*valid_df.columns).limit(1)
    corrupted_df = valid_df.unionByName(
        first_row_df.withColumns({c: F.lit(v) for c, v in altered.items()})
    )
    result = check_table({table: corrupted_df}.get, table)
    failures = {
        (check.name, check.column): n for check, n in result.failures.items() if n
    }
    assert failures == dict.fromkeys(expected, 1)
