"""Run data quality checks on a built warehouse and generate its data catalog.

Marts missing from the target are built first; existing ones are never overwritten. To check
incrementally updated marts, pass their :class:`~holdfast.warehouse.Warehouse` as ``source``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.models.specs import MART_NAMES
from holdfast.operators.totals import union_all
from holdfast.params import DEFAULT_PARAMS, Params
from holdfast.plans.build import ensure_built
from holdfast.quality.checks import CheckReport, run_checks
from holdfast.session import pinned
from holdfast.sources.catalog import publish_view
from holdfast.warehouse import Source, Warehouse

log = logging.getLogger(__name__)


def check_results(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Run all declared checks on the sources and models, and return the failure count per check.

    The failing rows are published as the ``failing_rows`` view, and a failed run is logged as an
    error.
    """
    report = _run_audit_checks(Warehouse.of(spark, source, params, target))
    publish_view(
        "failing_rows",
        report.all_failing_rows(),
        "Rows that failed the last check run.",
    )
    return report.results()


def check_failures(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Run all declared checks and return every failing row for remediation."""
    return _run_audit_checks(
        Warehouse.of(spark, source, params, target)
    ).all_failing_rows()


def mart_catalog(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Publish a catalog of every mart column with its stored type, description and null count."""
    return write_catalog(ensure_built(Warehouse.of(spark, source, params, target)))


def write_catalog(warehouse: Warehouse) -> DataFrame:
    """Write ``mart_catalog`` from the column types and descriptions in the marts' Parquet files."""
    warehouse.require_stored(*MART_NAMES)
    catalog_dfs = [
        _describe_columns(
            name, warehouse.spark.read.parquet(warehouse.store.location(name))
        )
        for name in MART_NAMES
    ]
    warehouse.store.replace("mart_catalog", union_all(catalog_dfs))
    return warehouse.store.read("mart_catalog")


def _run_audit_checks(warehouse: Warehouse) -> CheckReport:
    with pinned(warehouse.periods):
        report = run_checks(ensure_built(warehouse))
    if report.failed:
        num_failed = sum(map(bool, report.failures.values()))
        log.error(
            "the run failed: %d of %d checks found bad rows",
            num_failed,
            len(report.failures),
        )
    return report


def _describe_columns(table_name: str, df: DataFrame) -> DataFrame:
    column_profiles = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.lit(field.metadata["comment"]).alias("description"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(field.name)).alias("null_count"),
        )
        for field in df.schema
    ]
    return df.agg(F.array(*column_profiles).alias("columns")).select(
        F.inline("columns")
    )
