"""Test that the daily mart only sorts subscription spells that can affect its date range."""

from datetime import date

import pytest

from holdfast import Warehouse
from holdfast.params import ALL_CUSTOMERS, Params
from tests.support import get_physical_plan, collect_rows, write_extract


@pytest.mark.parametrize(
    ("tolerance", "floor", "live"),
    [(0, "2023-01-01", [1, 1, 2]), (7, "2022-12-25", [2, 1, 2])],
)
def test_filters_out_old_spells_unless_within_gap_tolerance(
    spark, tmp_path, tolerance, floor, live
):
    spells = [
        (1, 1, date(2022, 12, 1), date(2022, 12, 26)),
        (1, 1, date(2023, 1, 2), date(2023, 1, 3)),
        (1, 2, date(2020, 1, 1), date(2022, 12, 24)),
        (1, 2, date(2023, 1, 3), date(2023, 1, 3)),
        (1, 3, date(2020, 1, 1), date(2023, 1, 1)),
    ]
    extract_dir = write_extract(tmp_path, customers=[(1, "Valdoria")], activity=spells)
    warehouse = Warehouse(spark, extract_dir, Params(gap_tolerance_days=tolerance))
    warehouse.write("dim_subscription")
    daily_df = warehouse.sweep_subscriptions((), ALL_CUSTOMERS)
    assert f"GreaterThanOrEqual(to_date,{floor})" in get_physical_plan(
        daily_df, "formatted"
    )
    expected = [(date(2023, 1, 1 + offset), count) for offset, count in enumerate(live)]
    assert collect_rows(daily_df.filter("live_subscriptions > 0")) == expected
