"""Helpers for writing small extracts and comparing results with their SQL definitions."""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, redirect_stdout
from datetime import date
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.skew import HotKeys
from holdfast.session import run_concurrently, create_small_df
from holdfast.sources.extract import SCHEMAS
from holdfast.sources.files import SharedPath

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(text: str | None) -> date | None:
    """Parse a 'YYYY-MM-DD' or 'MM-DD' date, defaulting the year to 2024."""
    return text and date.fromisoformat(text if len(text) == 10 else f"2024-{text}")


def spell(
    customer_id: int, subscription_id: int, start: str | None, end: str | None
) -> tuple:
    return customer_id, subscription_id, day(start), day(end)


def write_rows(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a single Parquet file using a raw table's schema."""
    columns = [column.split() for column in SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_extract(extract_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all six raw tables, leaving unspecified tables empty."""
    for table in SCHEMAS:
        write_rows(extract_dir / f"{table}.parquet", table, tables.get(table, ()))
    return str(extract_dir)


def run_sql(query: str, extract_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on an extract's raw tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(extract_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        result = connection.sql(query)
        return result.columns, result.fetchall()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting a subset of columns."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def hot_keys(spark: SparkSession, key: str, values: Sequence[int]) -> HotKeys:
    """Mark the given values of a key column as hot keys."""
    keys_df = create_small_df(
        spark, [(value, 50) for value in values], "value bigint, slices int"
    )
    return HotKeys(key, keys_df if values else None)


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return a DataFrame's physical plan as text."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def operators_to_first_exchange(plan: str, table: str) -> Iterator[str]:
    """Yield the operators from each scan of a table up to and including its first shuffle."""
    stack: list[tuple[int, str]] = []
    for line in plan.splitlines():
        operator = line.lstrip(" :+-")
        depth = len(line) - len(operator)
        stack = [node for node in stack if node[0] < depth] + [(depth, operator)]
        if operator.startswith("FileScan") and table in operator:
            path_to_root = [text for _, text in reversed(stack)]
            exchange_indices = [
                i for i, text in enumerate(path_to_root) if text.startswith("Exchange")
            ]
            if exchange_indices:
                yield "\n".join(path_to_root[: exchange_indices[0] + 1])


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and small floating-point differences."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"got {got}, wanted {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, extract_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the query result."""
    columns, expected = run_sql(query, extract_dir)
    assert df.columns == columns
    assert_same_rows(collect_rows(df), expected)


def assert_job_matches_sql(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    query: str,
    extract_dirs: Sequence[str],
) -> None:
    """Run a job on several extracts concurrently and assert that each result matches the query."""

    def check_extract(extract_dir: str) -> None:
        try:
            assert_matches_sql(job(spark, extract_dir), query, extract_dir)
        except AssertionError as error:
            error.add_note(f"on the extract in {extract_dir}")
            raise

    run_concurrently(spark, check_extract, extract_dirs)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_before_commit(table: str, version: int = 1) -> AbstractContextManager:
    """Simulate a crash after the version's files are written but before it is committed."""
    return _inject_crash(table, version, commits=False)


def crash_after_commit(table: str, version: int = 1) -> AbstractContextManager:
    """Simulate a crash immediately after the version is committed."""
    return _inject_crash(table, version, commits=True)


def _inject_crash(table: str, version: int, commits: bool) -> AbstractContextManager:
    create_text = SharedPath.create_text

    def create_text_with_crash(path: SharedPath, text: str) -> None:
        is_target_commit = path.qualified().endswith(
            f"/{table}/commits/{version:010d}.json"
        )
        if commits or not is_target_commit:
            create_text(path, text)
        if is_target_commit:
            raise SimulatedCrash(table)

    return mock.patch.object(SharedPath, "create_text", create_text_with_crash)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def nulls_first_key(row: tuple) -> list:
        return [(value is not None, value) for value in row]

    return sorted(rows, key=nulls_first_key)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
