"""Active-user and subscription reports for one country and group, as a single long-format table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.metrics import active_users, subscriptions
from holdfast.operators.totals import union_all
from holdfast.params import Segment
from holdfast.session import materialise
from holdfast.warehouse import Source, Warehouse

# Maps each report to its key column, or None if it has no key.
CUSTOMER_REPORTS = {
    active_users.active_strict_asof: "customer_id",
    active_users.active_window_asof: "customer_id",
    active_users.active_reference_windows: "window_name",
    active_users.weekly_active_users: "week_start",
    active_users.rolling_active_daily: "day",
}
SUBSCRIPTION_REPORTS = {
    subscriptions.lapse_stats: None,
    subscriptions.subscription_coverage: "band",
    subscriptions.subscriptions_per_customer: None,
}


def segment_reports(
    spark: SparkSession,
    source: Source,
    country: str = "North Kestria",
    group: str = "Skin Care",
) -> DataFrame:
    """Run eight reports for a segment, returning one row per report, ``row_key`` and ``measure``.

    The segment's activity is filtered and materialised once for the customer reports, and once for
    the reports on subscriptions those customers own. Key-only reports get the measure 'active'.
    """
    warehouse = Warehouse.of(spark, source)
    segment = Segment(country, group)
    report_groups = [
        (_materialise_activity(warehouse.of_members(segment)), CUSTOMER_REPORTS),
        (_materialise_activity(warehouse.of_owners(segment)), SUBSCRIPTION_REPORTS),
    ]
    return union_all(
        _unpivot_measures(report.__name__, report(spark, segment_warehouse), key)
        for segment_warehouse, reports in report_groups
        for report, key in reports.items()
    )


def _materialise_activity(warehouse: Warehouse) -> Warehouse:
    extract = warehouse.extract
    return warehouse.changed(extract.with_activity(materialise(extract.activity)))


def _unpivot_measures(name: str, rows: DataFrame, key: str | None) -> DataFrame:
    rows = rows.withColumn("active", F.lit(1)) if rows.columns == [key] else rows
    measures = [
        F.struct(
            F.lit(column).alias("measure"),
            (F.lit(None) if dtype == "date" else F.col(column))
            .cast("double")
            .alias("number_value"),
            (F.col(column) if dtype == "date" else F.lit(None))
            .cast("date")
            .alias("date_value"),
        )
        for column, dtype in rows.dtypes
        if column != key
    ]
    row_key = F.col(key).cast("string") if key else F.lit("")
    return rows.select(
        F.lit(name).alias("report"),
        row_key.alias("row_key"),
        F.inline(F.array(*measures)),
    )
