"""Test every exact model and report against its reference SQL definition."""

from datetime import date

import pytest

from holdfast import Segment, Warehouse
from holdfast.definitions import build_definition_sql
from holdfast.metrics import cohorts, monthly, overview
from holdfast.metrics.by_segment import (
    CUSTOMER_REPORTS,
    SUBSCRIPTION_REPORTS,
    segment_reports,
)
from holdfast.reports import REPORTS
from tests.odd_extract import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    collect_rows,
    run_sql,
    spell,
    write_extract,
)

SEGMENT = Segment("North Kestria", "Skin Care")
APPROXIMATE_REPORTS = {
    "approx_active_users",
    "approx_period_quantiles",
    "sampled_retention_curve",
    "snapshot_tail_nowcast",
    "lifetime_curve_fit",
    "churn_risk_model",
    "winback_model",
    "customer_segments",
}
# segment_reports is tested separately below against the definitions of its eight component reports.
EXACT_REPORTS = sorted(set(REPORTS) - APPROXIMATE_REPORTS - {"segment_reports"})

# Together, these reports cover every code path by which a report reads stored marts.
STORED_MART_REPORTS = [
    "filter_options",
    "kpis",
    "kpis_all_filters",
    "overview_by_group",
    "monthly_metrics_filtered",
    "monthly_metrics_all_filters",
    "cohort_matrix_all_filters",
    "first_churn_survival",
    "active_users_daily_total",
    "dau_last_90",
    "lapse_stats",
    "winback_curve",
    "reconcile_mau",
    "snapshot_restatement",
]


@pytest.fixture(scope="module")
def hot(tmp_path_factory):
    """Write the edge-case extract plus one hot subscription duplicating many customers' spells."""
    tables = generate_edge_case_tables()
    tables["activity"] += [
        (cust_id, 5, *dates) for cust_id, _, *dates in tables["activity"][:30]
    ] * 3000
    return write_extract(tmp_path_factory.mktemp("hot"), **tables)


@pytest.mark.parametrize(
    "name",
    [
        "customer_periods",
        "subscription_periods",
        "gap_tolerance_sweep",
        "dim_subscription",
        "active_users_daily_total",
        "peak_concurrent_subscriptions",
        "check_subscription_owner",
        "kpis",
    ],
)
def test_report_matches_sql_with_hot_keys(spark, hot, name):
    warehouse = Warehouse(spark, hot)
    assert warehouse.hot_subscriptions.exist and warehouse.hot_customers.exist
    assert_matches_sql(REPORTS[name](spark, warehouse), build_definition_sql(name), hot)


@pytest.fixture(scope="module")
def narrowed(odd, tmp_path_factory):
    """Map each segment report to an extract of the edge-case activity filtered to the segment."""

    def get_segment_ids(column, model):
        predicate = (
            f"country = '{SEGMENT.country}' AND acq_taxonomy = '{SEGMENT.group}'"
        )
        query = (
            f"SELECT {column} FROM ({build_definition_sql(model)}) WHERE {predicate}"
        )
        return {value for (value,) in run_sql(query, odd)[1]}

    def write_filtered_extract(id_index, ids):
        activity = [
            row
            for row in generate_edge_case_tables()["activity"]
            if row[id_index] in ids
        ]
        return write_extract(tmp_path_factory.mktemp("narrowed"), activity=activity)

    cust_path = write_filtered_extract(
        0, get_segment_ids("customer_id", "dim_customer")
    )
    sub_path = write_filtered_extract(
        1, get_segment_ids("subscription_id", "dim_subscription")
    )
    return dict.fromkeys(CUSTOMER_REPORTS, cust_path) | dict.fromkeys(
        SUBSCRIPTION_REPORTS, sub_path
    )


@pytest.mark.parametrize("report", CUSTOMER_REPORTS | SUBSCRIPTION_REPORTS)
def test_segment_filters_report_activity(spark, odd, built, narrowed, report):
    for source in (odd, built):
        df = report(spark, source, SEGMENT)
        assert_matches_sql(df, build_definition_sql(report.__name__), narrowed[report])


def test_segment_reports_unpivots_all_component_reports(spark, odd, narrowed):
    expected = []
    for report, key in (CUSTOMER_REPORTS | SUBSCRIPTION_REPORTS).items():
        columns, rows = run_sql(build_definition_sql(report.__name__), narrowed[report])
        for record in (dict(zip(columns, row)) for row in rows):
            row_key = str(record.pop(key, ""))
            for measure, value in (record or {"active": 1}).items():
                typed_values = (
                    (None, value) if isinstance(value, date) else (value, None)
                )
                expected.append((report.__name__, row_key, measure, *typed_values))
    assert_same_rows(collect_rows(segment_reports(spark, odd)), expected)


def test_all_disables_filter_and_values_are_safe_from_sql_injection(spark, odd):
    unfiltered_df = monthly.monthly_metrics_filtered(spark, odd, "All", "All")
    assert_matches_sql(unfiltered_df, build_definition_sql("monthly_metrics"), odd)
    assert collect_rows(overview.kpis(spark, odd, Segment("x' OR '1'='1"))) == [
        (0, 0, 0.0, 0, 0, 0)
    ]


def test_reactivation_counts_towards_total_retention_but_not_survival(spark, tmp_path):
    activity = [spell(1, 10, "01-10", "03-20"), spell(1, 11, "07-05", "07-25")]
    folder = write_extract(tmp_path, customers=[(1, "Valdoria")], activity=activity)
    curve = collect_rows(
        cohorts.retention_curve(spark, folder), "tenure", "never_churned", "total"
    )
    assert [survived for _, survived, _ in curve] == [1, 1, 1, 0, 0, 0, 0, 0]
    assert [active for _, _, active in curve] == [1, 1, 1, 0, 0, 0, 1, 0]


def test_scorecard_requires_two_months_and_pct_change_from_zero_is_null(
    spark, tmp_path
):
    customers = [(1, None), (2, None)]
    july_activity = [spell(1, 10, "07-02", "07-03")]
    one_month_path = write_extract(
        tmp_path / "one", customers=customers, activity=july_activity
    )
    assert collect_rows(monthly.monthly_scorecard(spark, one_month_path)) == []

    activity = [*july_activity, spell(2, 20, "05-02", "05-03")]
    three_month_path = write_extract(
        tmp_path / "three", customers=customers, activity=activity
    )
    scorecard_rows = collect_rows(monthly.monthly_scorecard(spark, three_month_path))
    assert ("mau", day("07-01"), 1, 0, None, [1, 0, 1]) in scorecard_rows
    assert ("churned", day("07-01"), 0, 1, -100.0, [0, 1, 0]) in scorecard_rows


def test_monthly_churn_can_include_launch_month(spark, odd):
    months = collect_rows(monthly.monthly_churn(spark, odd, skip_months=()), "month")
    assert (day("2019-02-01"),) in months
