"""Test model business rules and parameters on hand-written rows."""

from collections import Counter
from datetime import date, timedelta

import pytest

from holdfast import Extract, Params, Warehouse
from holdfast.metrics import active_users, monthly, overview
from holdfast.plans.build import ensure_built
from holdfast.session import materialise
from tests.support import day, collect_rows, spell, write_extract

CASES = {
    "nested": [("01-01", "03-31"), ("01-10", "01-20"), ("02-15", "04-10")],
    "shared day": [("01-01", "01-31"), ("01-31", "02-10")],
    "back to back": [("01-01", "01-31"), ("02-01", "02-10")],
    "one-day hole": [("01-01", "01-31"), ("02-02", "02-10")],
    "repeat": [("01-05", "01-05"), ("01-05", "01-05")],
    "gap inside a month": [("01-01", "01-10"), ("01-20", "02-05")],
    "empty month": [("05-01", "05-31"), ("07-01", "12-31")],
    "future": [("09-05", "10-05")],
    "malformed": [("02-01", "01-01"), (None, "01-01"), ("01-01", None)],
}
IDS = {case: case_id for case_id, case in enumerate(CASES, 1)}


@pytest.fixture(scope="module")
def cases(tmp_path_factory):
    """Write an extract with one customer and one subscription per test case."""
    return write_extract(
        tmp_path_factory.mktemp("cases"),
        customers=[(case_id, "Valdoria") for case_id in IDS.values()],
        acq_orders=[
            (1, "Allergy"),
            (1, None),
            (2, "Nutrition"),
            (2, "Allergy"),
            (3, ""),
        ],
        activity=[
            spell(IDS[case], IDS[case], *dates)
            for case in CASES
            for dates in CASES[case]
        ],
    )


@pytest.mark.parametrize(
    ("tolerance", "expected"), [(0, [1, 1, 2, 2]), (1, [1, 1, 1, 2]), (2, [1, 1, 1, 1])]
)
def test_gap_tolerance_controls_interval_merging(spark, cases, tolerance, expected):
    warehouse = Warehouse(spark, cases, Params(gap_tolerance_days=tolerance))
    for model in ("customer_periods", "subscription_periods"):
        counts = Counter(
            key for (key,) in collect_rows(warehouse.table(model), "customer_id")
        )
        assert [counts[IDS[case]] for case in list(CASES)[:4]] == expected


def test_customer_dimension(spark, cases):
    customers_df = Warehouse(spark, cases).table("dim_customer")
    rows = {row[0]: row[2:] for row in collect_rows(customers_df)}
    assert [rows[case_id][0] for case_id in (1, 2, 3, 4)] == [
        "Unknown",
        "Allergy",
        "",
        "Unknown",
    ]
    assert rows[IDS["back to back"]][3:] == (day("02-10"), day("01-31"), True)
    assert rows[IDS["future"]][1:] == (
        *map(day, ["09-05", "09-01", "10-05", "10-05"]),
        True,
    )
    assert rows[IDS["malformed"]][1:] == (None, None, None, None, False)


def test_subscription_dimension_distinguishes_lifespan_from_active_days(spark, cases):
    subscriptions_df = Warehouse(spark, cases).table("dim_subscription")
    columns = ("lifespan_days", "active_days", "longest_gap_days", "spell_count")
    rows = {
        row[0]: row[1:]
        for row in collect_rows(subscriptions_df, "subscription_id", *columns)
    }
    assert rows[IDS["back to back"]] == (41, 41, 0, 2)
    assert rows[IDS["one-day hole"]] == (41, 40, 1, 2)
    assert rows[IDS["repeat"]] == (1, 1, 0, 1)
    assert IDS["malformed"] not in rows


def test_owner_is_lowest_id_even_if_unregistered_and_lowest_id_breaks_ties(
    spark, tmp_path
):
    id_pairs = [(1, 10), (2, 10), (2, 21), (2, 20)]
    activity = [
        spell(cust_id, sub_id, "08-01", "08-16") for cust_id, sub_id in id_pairs
    ]
    warehouse = Warehouse(
        spark, write_extract(tmp_path, customers=[(2, "X")], activity=activity)
    )
    columns = (
        "subscription_id",
        "customer_id",
        "acq_taxonomy",
        "is_first_subscription",
    )
    assert collect_rows(warehouse.table("dim_subscription"), *columns) == [
        (10, 1, None, True),
        (20, 2, "Unknown", True),
        (21, 2, "Unknown", False),
    ]
    last_day = collect_rows(warehouse.table("active_users_daily"))[-1]
    assert last_day == (day("08-16"), "X", "Unknown", 1, 1, 2)


def get_flagged_months(fact_df, case, flag):
    flagged_df = fact_df.filter(f"customer_id = {IDS[case]} AND {flag}")
    return [month.month for (month,) in collect_rows(flagged_df, "calendar_month")]


def test_customer_month_flags(spark, cases):
    df = materialise(Warehouse(spark, cases).table("fct_customer_month"))
    assert get_flagged_months(df, "gap inside a month", "has_active_subscription") == [
        1,
        2,
    ]
    assert get_flagged_months(
        df, "gap inside a month", "has_continuous_active_subscription"
    ) == [1]
    assert get_flagged_months(df, "gap inside a month", "has_churned_this_month") == [3]
    assert get_flagged_months(df, "empty month", "true") == [5, 6, 7, 8]
    assert get_flagged_months(
        df, "empty month", "has_reactivated_subscription_this_month"
    ) == [7]
    assert get_flagged_months(df, "future", "true") == []


def test_month_within_gap_tolerance_is_active_without_subscriptions(spark, cases):
    df = Warehouse(spark, cases, Params(gap_tolerance_days=31)).table(
        "fct_customer_month"
    )
    condition = "has_active_subscription AND active_subscription_count = 0"
    assert get_flagged_months(df, "empty month", condition) == [6]


def test_daily_and_monthly_counts_match_periods_with_custom_params(
    spark, odd, tmp_path
):
    params = Params(date(2024, 2, 29), 10, 45, date(2023, 11, 20))
    derived = Warehouse(spark, odd, params)
    stored = ensure_built(Warehouse(spark, odd, params, str(tmp_path)))
    for report in (
        active_users.active_users_daily_total,
        monthly.monthly_churn,
        overview.kpis,
    ):
        assert collect_rows(report(spark, derived)) == collect_rows(
            report(spark, stored)
        )

    periods_df = derived.labelled(derived.periods).filter("country IS NOT NULL")
    periods = collect_rows(periods_df, "customer_id", "start", "end")
    daily_rows = collect_rows(active_users.active_users_daily_total(spark, stored))
    assert (daily_rows[0][0], daily_rows[-1][0]) == (
        params.daily_start_date,
        params.snapshot_date,
    )
    for as_of, dau, in_window, _ in daily_rows:
        started = [(key, end) for key, start, end in periods if start <= as_of]
        assert dau == len({key for key, end in started if end >= as_of})
        assert in_window == len(
            {key for key, end in started if end >= as_of - timedelta(days=9)}
        )


def test_extract_can_be_created_from_dataframes(spark, cases):
    file_extract = Extract.read(spark, cases)
    df = file_extract.activity.selectExpr(
        "1 AS extra", *reversed(file_extract.activity.columns)
    )
    df_extract = Extract.of_frames(file_extract.customers, file_extract.acq_orders, df)
    assert collect_rows(overview.kpis(spark, Warehouse(spark, df_extract))) == [
        (9, 8, 8 / 9, 9, 1, 1)
    ]


@pytest.mark.parametrize(
    "setting", [{"active_window_days": 0}, {"gap_tolerance_days": -1}]
)
def test_invalid_params_are_rejected(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        Params(**setting)
