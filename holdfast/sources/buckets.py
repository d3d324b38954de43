"""Read and write bucketed Parquet, so that joins on the bucket key avoid a shuffle."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.sources.catalog import quote_literal

# Without concurrent output file writers, Spark sorts each task's rows by bucket before writing.
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 16


@dataclass(frozen=True)
class BucketSpec:
    """A layout that hashes rows by one ``key`` column into ``count`` buckets."""

    key: str
    count: int

    def align(self, df: DataFrame) -> DataFrame:
        """Repartition by the bucket key so that each task holds one bucket and writes one file."""
        return df.repartition(self.count, self.key)

    def write(self, df: DataFrame, location: str) -> None:
        """Write bucketed Parquet to a new folder. Repartition with :meth:`align` first."""
        conf = df.sparkSession.conf
        conf.set(OPEN_FILES_SETTING, conf.get(OPEN_FILES_SETTING, str(OPEN_FILES)))
        with _temp_table(df.sparkSession) as table:
            df.write.bucketBy(self.count, self.key).saveAsTable(
                table, "parquet", path=location
            )

    def read(self, spark: SparkSession, schema: StructType, location: str) -> DataFrame:
        """Read a folder created by :meth:`write`, exposing its bucketing to the optimiser."""
        with _temp_table(spark) as table:
            spark.sql(
                f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({self.key}) INTO {self.count} BUCKETS LOCATION {quote_literal(location)}"
            )
            return spark.table(table)


@contextmanager
def _temp_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, since Spark tracks bucketing only in its catalog.

    The table is dropped on exit, which doesn't affect its files or DataFrames that read them.
    """
    table = f"holdfast_buckets_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
