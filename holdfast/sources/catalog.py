"""Register views and stored tables in the Spark SQL catalog, with their descriptions."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TABLE_COMMENT = "table_comment"

_SCHEMA_DIGEST_PROPERTY = "holdfast.shape"


def with_description(df: DataFrame, description: str) -> DataFrame:
    """Add a table description to the schema metadata, preserving any column comments.

    Temporary views and Parquet files keep column metadata but don't support a table comment, so
    the description is stored on every column.
    """
    columns = [
        F.col(field.name).alias(
            field.name, metadata=field.metadata | {TABLE_COMMENT: description}
        )
        for field in df.schema
    ]
    return df.select(*columns)


def get_description(df: DataFrame) -> str | None:
    """Return the view or table description set by :func:`with_description`, if any."""
    return df.schema[0].metadata.get(TABLE_COMMENT)


def publish_view(name: str, df: DataFrame, description: str) -> DataFrame:
    """Create or replace a temporary view with a description, preserving column comments."""
    view = with_description(df, description)
    view.createOrReplaceTempView(name)
    return view


def register_table(
    spark: SparkSession,
    database: str,
    name: str,
    *,
    location: str,
    schema: StructType,
    description: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Register a Parquet folder as an external table without modifying any files.

    An unpartitioned table with an unchanged definition switches location atomically, so it stays
    available to readers.
    """
    table = f"{_quote_identifier(database)}.{_quote_identifier(name)}"
    exists = spark.catalog.tableExists(table)
    if exists and spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(f"{table} exists and owns its data; choose another database")
    schema_ddl = _build_schema_ddl(schema, description, partition_by)
    digest = hashlib.sha256(schema_ddl.encode()).hexdigest()
    if exists and not partition_by and _get_schema_digest(spark, table) == digest:
        spark.sql(f"ALTER TABLE {table} SET LOCATION {quote_literal(location)}")
        return
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(
        f"CREATE TABLE {table} {schema_ddl} LOCATION {quote_literal(location)} "
        f"TBLPROPERTIES ('{_SCHEMA_DIGEST_PROPERTY}' = '{digest}')"
    )
    if partition_by:
        spark.catalog.recoverPartitions(table)


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it doesn't exist."""
    name = _quote_identifier(database)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {quote_literal(location)}"
    )


def _build_schema_ddl(
    schema: StructType, description: str, partition_by: Sequence[str]
) -> str:
    """Build the DDL shared by a table's versions: columns, format, partitioning and comment."""
    columns = ", ".join(
        f"{_quote_identifier(field.name)} {field.dataType.simpleString()} "
        f"COMMENT {quote_literal(field.metadata['comment'])}"
        for field in schema
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(_quote_identifier, partition_by))})"
        if partition_by
        else ""
    )
    return f"({columns}) USING parquet {partition_clause} COMMENT {quote_literal(description)}"


def _get_schema_digest(spark: SparkSession, table: str) -> str:
    return (
        spark.sql(f"SHOW TBLPROPERTIES {table} ('{_SCHEMA_DIGEST_PROPERTY}')")
        .first()
        .value
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_literal(value: str) -> str:
    """Escape and quote a string as a Spark SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
