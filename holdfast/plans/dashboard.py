"""Precompute and store dashboard panels so they can be served without a cluster."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.metrics import cohorts, monthly, overview
from holdfast.operators.totals import sum_by_group, union_all
from holdfast.params import (
    DEFAULT_PARAMS,
    ALL_CUSTOMERS,
    DIMENSION_COLUMNS,
    Params,
    Segment,
)
from holdfast.plans.build import ensure_built
from holdfast.session import (
    materialise,
    passing_scratch,
    run_concurrently,
    create_small_df,
)
from holdfast.warehouse import Source, Warehouse

PANEL_MARTS = (
    "dim_customer",
    "fct_customer_month",
    "cohort_retention",
    "active_users_daily",
)


class _SegmentAggregates(Warehouse):
    """A warehouse with its two large tables pre-aggregated once by dimension for one segment."""

    def __init__(self, warehouse: Warehouse, segment: Segment) -> None:
        super().__init__(
            warehouse.spark, warehouse.extract, warehouse.params, warehouse.target
        )
        holdings_df = warehouse.holdings(segment).drop("customer_id")
        self._holdings = materialise(
            sum_by_group([holdings_df], [*DIMENSION_COLUMNS, "subscription_id"])
        )
        self._months = materialise(
            sum_by_group(
                [warehouse.monthly_flags(segment)], [*DIMENSION_COLUMNS, "month"]
            )
        )

    def holdings(self, segment: Segment = ALL_CUSTOMERS) -> DataFrame:
        return segment.select(self._holdings)

    def monthly_flags(self, segment: Segment = ALL_CUSTOMERS) -> DataFrame:
        return segment.select(self._months)


class Dashboard:
    """The panels for one snapshot, segment and maximum tenure, stored under a warehouse target."""

    def __init__(
        self,
        warehouse: Warehouse,
        segment: Segment = ALL_CUSTOMERS,
        max_tenure: int = 12,
    ) -> None:
        self.warehouse = warehouse
        self.segment = segment
        self.max_tenure = max_tenure
        filters = {**asdict(segment), "max_tenure": max_tenure}
        # Filter values can contain any character, so use their hash as the directory name.
        digest = hashlib.sha256(json.dumps(filters).encode()).hexdigest()[:16]
        self.store = warehouse.dashboard_store(digest)
        self._made_from = filters | {
            mart: warehouse.provenance(mart) for mart in PANEL_MARTS
        }

    def panels(self) -> dict[str, Callable[[SparkSession, Warehouse], DataFrame]]:
        """Map each panel name to its report function, with this dashboard's filters applied."""
        segment_reports = (
            overview.kpis,
            monthly.monthly_metrics,
            monthly.monthly_scorecard,
            monthly.acquisition_by_month,
            overview.overview_by_group,
            monthly.monthly_churn,
        )
        tenure_reports = (
            cohorts.cohort_heatmap,
            cohorts.retention_curve,
            cohorts.retention_curve_by_group,
        )
        return {
            "filter_options": overview.filter_options,
            **{
                report.__name__: partial(report, segment=self.segment)
                for report in segment_reports
            },
            **{
                report.__name__: partial(
                    report, segment=self.segment, max_tenure=self.max_tenure
                )
                for report in tenure_reports
            },
        }

    def refresh(self) -> DataFrame:
        """Compute missing or stale panels from the stored marts, and reuse the rest."""
        self.warehouse.require_stored(*PANEL_MARTS)
        spark = self.warehouse.spark
        reports = self.panels()
        stale_panels = [
            panel for panel in reports if not self.store.holds(panel, self._made_from)
        ]

        def refresh_panel(panel: str) -> tuple[str, str, int]:
            if panel in stale_panels:
                self.store.replace(
                    panel, reports[panel](spark, aggregates), self._made_from
                )
            return (
                panel,
                "computed" if panel in stale_panels else "reused",
                self.read(panel).count(),
            )

        with passing_scratch():
            aggregates = (
                _SegmentAggregates(self.warehouse, self.segment)
                if stale_panels
                else None
            )
            results = run_concurrently(spark, refresh_panel, reports)
        return create_small_df(
            spark, results, "panel string, action string, row_count bigint"
        )

    def read(self, panel: str) -> DataFrame:
        """Read a stored panel."""
        return self.store.read(panel)


def dashboard_refresh(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    params: Params = DEFAULT_PARAMS,
    segment: Segment = ALL_CUSTOMERS,
    max_tenure: int = 12,
) -> DataFrame:
    """Refresh the dashboard twice, to confirm that the second run reuses every stored panel."""
    warehouse = ensure_built(Warehouse.of(spark, source, params, target), PANEL_MARTS)
    return union_all(
        Dashboard(warehouse, segment, max_tenure)
        .refresh()
        .select(F.lit(run_number).cast("long").alias("run_number"), "*")
        for run_number in (1, 2)
    )
