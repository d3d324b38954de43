"""Run the declared data quality checks on a warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.models.specs import MODELS
from holdfast.operators.totals import sum_by_group, union_all
from holdfast.quality.rules import CHECKS, Check, RowCheck, TableLoader
from holdfast.session import pinned, run_concurrently, create_small_df
from holdfast.sources.extract import SOURCES
from holdfast.warehouse import Warehouse

CHECKED_TABLES = (*SOURCES, *MODELS)


@dataclass(frozen=True)
class TableCheckResult:
    """A table's row count and the failure count for each of its checks."""

    row_count: int
    failures: dict[Check, int]

    @property
    def failed_checks(self) -> list[Check]:
        return [check for check, failures in self.failures.items() if failures]


@dataclass(frozen=True)
class CheckReport:
    """The results of a data quality check run."""

    warehouse: Warehouse
    failures: dict[Check, int]

    @property
    def failed(self) -> bool:
        """Whether any check failed."""
        return any(self.failures.values())

    def results(self) -> DataFrame:
        """Return one row per check, including checks that passed."""
        return create_small_df(
            self.warehouse.spark,
            [
                (check.table, check.name, check.column, n)
                for check, n in self.failures.items()
            ],
            "table_name string, check_name string, column_name string, failures bigint",
        )

    def failing_rows(self, table: str, name: str, column: str = "") -> DataFrame:
        """Return the failing rows for one check listed in :meth:`results`."""
        checks = {
            (check.table, check.name, check.column): check for check in self.failures
        }
        return checks[table, name, column].failing_rows(self.warehouse.table)

    def all_failing_rows(self) -> DataFrame:
        """Return every failing row as JSON, with its table, check and column names."""
        schema = "table_name string, check_name string, column_name string, failing_row string"
        row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
        failure_dfs = [
            check.failing_rows(self.warehouse.table).select(
                F.lit(check.table).alias("table_name"),
                F.lit(check.name).alias("check_name"),
                F.lit(check.column).alias("column_name"),
                row_json.alias("failing_row"),
            )
            for check, failures in self.failures.items()
            if failures
        ]
        return union_all(
            [create_small_df(self.warehouse.spark, [], schema), *failure_dfs]
        )


def run_checks(
    warehouse: Warehouse, tables: Sequence[str] = CHECKED_TABLES
) -> CheckReport:
    """Run all checks for the given tables of a built warehouse, continuing past failed checks."""
    warehouse.require_stored(
        *[name for name in tables if name in MODELS and MODELS[name].is_mart]
    )
    if "subscription_periods" in tables:
        warehouse = warehouse.sharing_subscription_periods()
    with pinned(warehouse.periods):
        results = run_concurrently(
            warehouse.spark, lambda name: check_table(warehouse.table, name), tables
        )
    failures = {check: n for result in results for check, n in result.failures.items()}
    return CheckReport(warehouse, failures)


def check_table(load_table: TableLoader, name: str) -> TableCheckResult:
    """Count a table's rows and the failures of all its checks in one Spark action."""
    checks = {
        f"check_{i}": check for i, check in enumerate(CHECKS) if check.table == name
    }
    agg_exprs = [F.count("*").alias("row_count")]
    failure_count_dfs = []
    for alias, check in checks.items():
        if isinstance(check, RowCheck):
            agg_exprs.append(F.count_if(F.expr(check.fails_if)).alias(alias))
        else:
            failure_count_dfs.append(
                check.failing_rows(load_table).agg(F.count("*").alias(alias))
            )
    counts = sum_by_group(
        [load_table(name).agg(*agg_exprs), *failure_count_dfs]
    ).first()
    return TableCheckResult(
        counts["row_count"], {check: counts[a] for a, check in checks.items()}
    )
