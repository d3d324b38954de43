"""Test reports on a minimal dataset against hand-calculated results.

Customer 1 is active in March, renews with no gap for ten days of April, is inactive in May and
reactivates for June. Customer 2 subscribes in mid-June and stays active. The others never subscribe.
"""

import json
import unicodedata

import pytest

from holdfast.plans.audit import check_failures
from holdfast.reports import REPORTS
from tests.support import assert_same_rows, day, collect_rows, spell, write_extract

COMPOSED, DECOMPOSED = (unicodedata.normalize(form, "São") for form in ("NFC", "NFD"))
MARCH, APRIL, MAY, JUNE, JULY = (day(f"0{month}-01") for month in range(3, 8))
FIRST_CURVE = [
    (0, 1, 1, 1),
    (1, 1, 0, 1),
    (2, 1, 0, 0),
    (3, 1, 0, 1),
    (4, 1, 0, 0),
    (5, 1, 0, 0),
]
SECOND_CURVE = [(0, 1, 1, 1), (1, 1, 1, 1), (2, 1, 1, 1)]

EXPECTED_RESULTS = {
    "subscription_periods_tol1": [
        (10, 1, 1, MARCH, day("04-10"), 2, True),
        (11, 1, 1, JUNE, day("06-30"), 1, True),
        (20, 2, 1, day("06-16"), day("08-31"), 1, True),
    ],
    "cohort_matrix": [(MARCH, *point) for point in FIRST_CURVE]
    + [(JUNE, *point) for point in SECOND_CURVE],
    "retention_curve_by_country": (
        [("A", *point) for point in FIRST_CURVE]
        + [("B", *point) for point in SECOND_CURVE]
    ),
    "churn_by_tenure": [(1, 2, 0, 0.0), (2, 1, 1, 1.0), (4, 1, 1, 1.0)],
    "stickiness_by_month": [
        (MARCH, 1, 1.0, 1.0),
        (APRIL, 1, 1 / 3, 1 / 3),
        (MAY, 0, 0.0, None),
        (JUNE, 2, 1.5, 0.75),
        (JULY, 1, 1.0, 1.0),
    ],
    "label_variants": [
        ("country", " são", COMPOSED, 1),
        ("country", DECOMPOSED, COMPOSED, 1),
    ],
    "customer_churn_events": [
        (1, 1, day("03-31"), True, APRIL, 0),
        (1, 2, day("04-10"), False, JUNE, 51),
        (1, 3, day("06-30"), False, None, None),
    ],
    "reactivations_by_month": [
        (MARCH, 0, 0, 0),
        (APRIL, 0, 1, 1),
        (MAY, 0, 0, 0),
        (JUNE, 1, 1, 1),
        (JULY, 0, 0, 0),
    ],
    "winback_curve": [(MAY, 1, 1, 1, 1.0), (MAY, 2, 1, 1, 1.0)],
    "lifecycle_transitions": [
        (APRIL, "new", "retained", 1, 1.0),
        (MAY, "retained", "churned", 1, 1.0),
        (JUNE, "churned", "reactivated", 1, 1.0),
        (JULY, "reactivated", "churned", 1, 1.0),
        (JULY, "new", "retained", 1, 1.0),
    ],
}


@pytest.fixture(scope="module")
def tiny(tmp_path_factory):
    countries = ["A", "B", COMPOSED, COMPOSED, DECOMPOSED, " são"]
    activity = [
        spell(1, 10, "03-01", "03-31"),
        spell(1, 10, "04-01", "04-10"),
        spell(1, 11, "06-01", "06-30"),
        spell(2, 20, "06-16", "08-31"),
        spell(2, 21, "07-01", None),
    ]
    folder = tmp_path_factory.mktemp("tiny")
    return write_extract(folder, customers=enumerate(countries, 1), activity=activity)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_matches_expected_results(spark, tiny, name):
    assert_same_rows(collect_rows(REPORTS[name](spark, tiny)), EXPECTED_RESULTS[name])


def test_daily_active_users_has_one_row_per_filter_combination(spark, tiny):
    daily_df = REPORTS["active_users_daily_all_filters"](spark, tiny)
    expected_counts = {"A": (0, 1, 0), "All": (1, 2, 1), "B": (1, 1, 1)}
    assert collect_rows(daily_df.filter("day = DATE '2024-07-01'")) == [
        (country, group, JULY, *expected_counts[country])
        for country in expected_counts
        for group in ("All", "Unknown")
    ]


def test_check_failures_reports_only_spell_with_null_to_date(spark, tiny):
    ((*check, row_json),) = collect_rows(check_failures(spark, tiny))
    assert check == ["activity", "not_null", "to_date"]
    assert list(json.loads(row_json).values()) == [2, 21, "2024-07-01", None]
