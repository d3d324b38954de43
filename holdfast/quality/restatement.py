"""Measure how an incremental delivery restates published metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.metrics.counts import monthly_counts
from holdfast.operators.totals import sum_by_group
from holdfast.sources.extract import Extract
from holdfast.warehouse import Source, Warehouse

_METRIC_COLUMNS = {"mau": "mau", "acquired": "new_customers", "churned": "churned"}


def snapshot_restatement(
    spark: SparkSession, source: Source, delivery: Extract | None = None
) -> DataFrame:
    """Compare monthly metrics before and after applying late-arriving spells and registrations.

    ``delivery`` defaults to the one in the extract's folder. The snapshot month is included
    because it changes the most.
    """
    old = Warehouse.of(spark, source)
    new = old.changed(
        old.extract.with_delivery(delivery or old.extract.next_delivery())
    )
    warehouses = {"old": old, "new": new}
    metric_dfs = [
        monthly_counts(warehouse, with_partial_month=True).select(
            "month",
            *[
                F.col(column).alias(f"{name}_{version}")
                for name, column in _METRIC_COLUMNS.items()
            ],
        )
        for version, warehouse in warehouses.items()
    ]
    output_columns = [
        f"{name}_{version}" for name in _METRIC_COLUMNS for version in warehouses
    ]
    return sum_by_group(metric_dfs, ["month"]).select("month", *output_columns)
