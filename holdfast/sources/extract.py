"""Read the raw tables: a full snapshot extract and its incremental deliveries.

Each table is a Parquet file or folder named ``<table>.parquet``. Schemas are declared, never
inferred, so a schema mismatch fails instead of propagating downstream.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.operators.skew import HotKeys
from holdfast.operators.totals import union_all
from holdfast.session import tune_partition_sizes
from holdfast.sources.files import SharedPath, fingerprint_files

SOURCES = ("customers", "acq_orders", "activity")

_EXTRACT_SCHEMAS = {
    "customers": "customer_id bigint, customer_country string",
    "acq_orders": "customer_id bigint, taxonomy_business_category_group string",
    "activity": "customer_id bigint, subscription_id bigint, from_date date, to_date date",
}
SCHEMAS = _EXTRACT_SCHEMAS | {
    f"{name}_delta": f"{columns}, loaded_at timestamp_ntz"
    for name, columns in _EXTRACT_SCHEMAS.items()
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema and tune partition settings for its size."""
    schema = StructType.fromDDL(SCHEMAS[name])
    location = f"{folder}/{name}.parquet"
    # Select only the declared columns, since partition discovery can add others.
    df = spark.read.schema(schema).parquet(location).select(*schema.names)
    tune_partition_sizes(spark, SharedPath(spark, location).size())
    return df


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read one raw table as a file stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    location = f"{folder}/{name}.parquet"
    tune_partition_sizes(spark, SharedPath(spark, location).size())
    if not SharedPath(spark, location).is_folder():
        # File streams require a folder or a glob, so use a glob that matches only this file.
        location = f"{folder}/{{{name}}}.parquet"
    return reader.parquet(location)


class Extract:
    """The three raw tables, each loaded lazily on first use.

    ``fingerprint()`` identifies their contents. Stored tables record it, so that stale tables
    built from different data can be detected.
    """

    def __init__(
        self,
        load_table: Callable[[str], DataFrame],
        fingerprint: Callable[[], str],
        folder: str | None = None,
    ) -> None:
        self.table = cache(load_table)
        self.fingerprint = cache(fingerprint)
        self.folder = folder

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Extract:
        """Read the full extract from a folder."""
        return cls._from_files(spark, folder, "")

    @classmethod
    def read_delivery(cls, spark: SparkSession, folder: str) -> Extract:
        """Read a folder's ``_delta`` tables: rows loaded after an extract, with ``loaded_at``."""
        return cls._from_files(spark, folder, "_delta")

    @classmethod
    def of_frames(
        cls,
        customers: DataFrame,
        acq_orders: DataFrame,
        activity: DataFrame,
        version: str | None = None,
    ) -> Extract:
        """Create an extract from DataFrames. Stored marts are reused only if ``version`` matches."""
        dfs = {
            name: df.to(StructType.fromDDL(SCHEMAS[name]))
            for name, df in zip(SOURCES, (customers, acq_orders, activity))
        }
        fingerprint = version or uuid.uuid4().hex
        return cls(lambda name: dfs[name], lambda: fingerprint)

    @classmethod
    def _from_files(cls, spark: SparkSession, folder: str, suffix: str) -> Extract:
        locations = [f"{folder}/{name}{suffix}.parquet" for name in SOURCES]
        return cls(
            lambda name: read_table(spark, folder, name + suffix),
            lambda: fingerprint_files(spark, locations),
            folder,
        )

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def acq_orders(self) -> DataFrame:
        return self.table("acq_orders")

    @property
    def activity(self) -> DataFrame:
        return self.table("activity")

    @cached_property
    def hot_keys(self) -> dict[str, HotKeys]:
        """The skewed customer and subscription ids in the activity table, detected in one probe."""
        return HotKeys.probe_each(self.activity, ["customer_id", "subscription_id"])

    def narrowed(self, filter_fn: Callable[[DataFrame], DataFrame]) -> Extract:
        """Return a copy with the same filter, usually on ``customer_id``, applied to each table."""
        fingerprint = uuid.uuid4().hex
        return Extract(lambda name: filter_fn(self.table(name)), lambda: fingerprint)

    def with_activity(self, activity: DataFrame) -> Extract:
        """Return a copy with the given subset of activity rows, reusing this extract's hot keys."""
        fingerprint = uuid.uuid4().hex
        subset = Extract(
            lambda name: activity if name == "activity" else self.table(name),
            lambda: fingerprint,
        )
        subset.hot_keys = self.hot_keys
        return subset

    def next_delivery(self) -> Extract:
        """Read the delivery stored in the same folder as this extract."""
        if self.folder is None:
            raise ValueError(
                "this extract wasn't read from one folder; pass a delivery explicitly"
            )
        return Extract.read_delivery(self.activity.sparkSession, self.folder)

    def with_delivery(self, delivery: Extract) -> Extract:
        """Return a new extract with an incremental delivery applied.

        Spells and acquisition rows are appended, and customer records are upserted. Across all
        deliveries the latest ``loaded_at`` wins, with ties broken by country (descending, nulls
        last). The result is therefore independent of delivery order and batch boundaries.
        """
        return _IncrementalExtract(self, [delivery])


class _IncrementalExtract(Extract):
    """A full extract merged with its subsequent incremental deliveries."""

    def __init__(self, extract: Extract, deliveries: list[Extract]) -> None:
        self._extract = extract
        self._deliveries = deliveries
        parts = [extract, *deliveries]
        super().__init__(
            self._merge, lambda: " + ".join(part.fingerprint() for part in parts)
        )

    def with_delivery(self, delivery: Extract) -> Extract:
        return _IncrementalExtract(self._extract, [*self._deliveries, delivery])

    def _merge(self, name: str) -> DataFrame:
        base_df = self._extract.table(name)
        delta_df = union_all(delivery.table(name) for delivery in self._deliveries)
        if name != "customers":
            return base_df.unionByName(delta_df.select(*base_df.columns))
        latest_country = F.max(F.struct("loaded_at", "customer_country"))[
            "customer_country"
        ]
        updates_df = delta_df.groupBy("customer_id").agg(
            latest_country.alias("customer_country")
        )
        return base_df.join(updates_df, "customer_id", "left_anti").unionByName(
            updates_df
        )
