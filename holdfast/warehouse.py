"""Build, store and read the models for a given extract and set of parameters."""

from __future__ import annotations

import copy
import hashlib
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import cached_property
from typing import TypeAlias

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.models import dimensions, fact, ownership, periods, rollups, staging
from holdfast.models.periods import CUSTOMER_KEY, SUBSCRIPTION_KEY
from holdfast.models.specs import MODELS
from holdfast.operators.intervals import merge_intervals, build_timeline
from holdfast.operators.joins import sort_merge_join, salted_join
from holdfast.operators.skew import HotKeys
from holdfast.operators.totals import sum_by_group
from holdfast.params import (
    DEFAULT_PARAMS,
    ALL_CUSTOMERS,
    DIMENSION_COLUMNS,
    Params,
    Segment,
)
from holdfast.session import scratch_folder, get_shuffle_partitions
from holdfast.sources import catalog
from holdfast.sources.buckets import BucketSpec
from holdfast.sources.extract import SOURCES, Extract
from holdfast.sources.files import SharedPath
from holdfast.sources.store import Commit, MissingTableError, TableStore

Source: TypeAlias = "str | Warehouse"


class Warehouse:
    """Provides the models and their intermediate results as DataFrames.

    A mart is read from ``target`` if it was built from the same extract with the same parameters.
    Otherwise it is derived from the raw tables, so a stale mart is never read.

    Stored marts are registered in the catalog under ``database``, whose default name is derived
    from the target path. ``partition_by`` maps a mart to its partition columns. Marts are
    unpartitioned by default: clustered by customer, the fact table takes about a fifth of the
    space it does when partitioned by month, which only benefits single-month queries.

    ``bucketed`` optimises tables for upserts: unpartitioned tables are bucketed by their merge key,
    so merging an incremental load doesn't shuffle them.
    """

    def __init__(
        self,
        spark: SparkSession,
        extract: Extract | str,
        params: Params = DEFAULT_PARAMS,
        target: str | None = None,
        database: str | None = None,
        partition_by: Mapping[str, Sequence[str]] | None = None,
        bucketed: bool = False,
    ) -> None:
        self.spark = spark
        self.extract = (
            extract if isinstance(extract, Extract) else Extract.read(spark, extract)
        )
        self.params = params
        self.target = target
        self._database = database
        self._partition_by = partition_by or {}
        self._bucketed = bucketed

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        source: Source,
        params: Params = DEFAULT_PARAMS,
        target: str | None = None,
    ) -> Warehouse:
        """Return ``source`` unchanged if it is a warehouse, or create one from an extract path."""
        return (
            source
            if isinstance(source, Warehouse)
            else cls(spark, source, params, target)
        )

    def changed(
        self, extract: Extract | None = None, params: Params | None = None
    ) -> Warehouse:
        """A warehouse on the same target with another extract or other parameters."""
        return Warehouse(
            self.spark,
            extract or self.extract,
            params or self.params,
            self.target,
            self._database,
            self._partition_by,
            self._bucketed,
        )

    def of_members(self, segment: Segment) -> Warehouse:
        """Return a warehouse with only the segment's customers' spells, or self if unfiltered."""
        if segment.is_everyone:
            return self
        customers_df = self.labels(segment)
        activity_df = self.extract.activity
        filtered_df = salted_join(
            activity_df, customers_df, "customer_id", "left_semi", self.hot_customers
        )
        return self.changed(self.extract.with_activity(filtered_df))

    def of_owners(self, segment: Segment) -> Warehouse:
        """Return a warehouse with any customer's spells on the subscriptions the segment owns."""
        if segment.is_everyone:
            return self
        owners_df = self.subscription_owners(segment)
        activity_df = self.extract.activity
        filtered_df = salted_join(
            activity_df,
            owners_df,
            *SUBSCRIPTION_KEY,
            "left_semi",
            self.hot_subscriptions,
        )
        return self.changed(self.extract.with_activity(filtered_df))

    # Storage and publishing

    @cached_property
    def store(self) -> TableStore:
        """The table store at the target. If unset, a shared scratch path is chosen on first use."""
        store = TableStore(self.spark, self.target)
        self.target = store.root
        return store

    def dashboard_store(self, filter_key: str) -> TableStore:
        """Return the dashboard's table store for this snapshot and filter selection."""
        folder = f"{self.store.root}/dashboard/{self.params.snapshot_date}/{filter_key}"
        return TableStore(self.spark, folder)

    @property
    def database(self) -> str:
        """The catalog database that holds the stored marts."""
        digest = hashlib.sha256(self.store.root.encode()).hexdigest()
        return self._database or f"holdfast_{digest[:12]}"

    def provenance(self, name: str) -> dict[str, str]:
        """Return the extract fingerprint and the parameter values that a model depends on."""
        model_params = {
            field: str(getattr(self.params, field)) for field in MODELS[name].parameters
        }
        return {"extract": self.extract.fingerprint(), **model_params}

    def is_stored(self, *names: str) -> bool:
        """Return True if the target has a committed, up-to-date table for each of the marts."""
        return self.target is not None and all(
            MODELS[name].is_mart and self.store.holds(name, self.provenance(name))
            for name in names
        )

    def require_stored(self, *names: str) -> None:
        """Raise unless the marts have been built from this extract with these parameters."""
        if missing := [name for name in names if not self.is_stored(name)]:
            raise MissingTableError(
                f"not built for this extract and parameters: {', '.join(missing)}"
            )

    def buckets_for(self, name: str) -> BucketSpec | None:
        """Return a table's bucket spec, or None if it is partitioned or has no merge key."""
        merge_key = MODELS[name].merge_key
        is_partitioned = name in self._partition_by
        return (
            BucketSpec(merge_key, get_shuffle_partitions(self.spark))
            if merge_key and not is_partitioned
            else None
        )

    def stage(self, name: str, rows: DataFrame, buckets: BucketSpec | None) -> Commit:
        """Write a model's rows and description metadata as a new, uncommitted table version."""
        rows = catalog.with_description(
            MODELS[name].conform(rows), MODELS[name].description
        )
        partition_cols = () if buckets else self._partition_by.get(name, ())
        provenance = self.provenance(name)
        return self.store.stage(
            name, rows, provenance, buckets=buckets, partition_by=partition_cols
        )

    def write(self, name: str) -> None:
        """Recompute a model and overwrite its stored table."""
        rows = self.derive(name)
        buckets = self.buckets_for(name) if self._bucketed else None
        # Rows shuffled on the bucket key are already partitioned by bucket.
        self.store.commit({name: self.stage(name, rows, buckets)})

    def publish(self, name: str) -> DataFrame:
        """Expose a model and its description as a session view under its unqualified name."""
        return catalog.publish_view(name, self.table(name), MODELS[name].description)

    def register(self, name: str) -> DataFrame:
        """Publish a stored mart and register its latest version and description in the catalog."""
        self.require_stored(name)
        rows = self.publish(name)
        catalog.ensure_database(self.spark, self.database, self.store.root)
        catalog.register_table(
            self.spark,
            self.database,
            name,
            location=self.store.location(name),
            schema=rows.schema,
            description=MODELS[name].description,
            partition_by=self.store.current(name).partition_by,
        )
        return rows

    # Models

    def table(self, name: str) -> DataFrame:
        """Return a raw table or a model, deriving the model unless an up-to-date one is stored."""
        if name in SOURCES:
            return self.extract.table(name)
        if self.is_stored(name):
            return MODELS[name].conform(self.store.read(name))
        return self.derive(name)

    def derive(self, name: str) -> DataFrame:
        """Compute a model from its upstream dependencies, even if it is already stored."""
        match name:
            case "stg_customers":
                rows = staging.stage_customers(self.extract.customers)
            case "stg_acq_orders":
                rows = staging.stage_acq_orders(self.extract.acq_orders)
            case "stg_activity":
                rows = staging.stage_activity(self.extract.activity)
            case "customer_periods":
                rows = periods.to_customer_periods(self.periods)
            case "subscription_periods":
                rows = periods.to_subscription_periods(self.subscription_periods)
            case "dim_customer":
                rows = dimensions.build_dim_customer(
                    self._staged_labels(), self.periods
                )
            case "dim_subscription":
                rows = dimensions.build_dim_subscription(
                    self.subscription_summaries,
                    self.labels(),
                    self.params.snapshot_date,
                    self.hot_customers,
                    in_place=self._bucketed,
                )
            case "fct_customer_month":
                subscription_counts_df = self.holding_levels(self.params.snapshot_month)
                rows = fact.build_fct_customer_month(
                    subscription_counts_df, self.table("dim_customer")
                )
            case "cohort_retention":
                rows = rollups.with_retention_rates(
                    self.sweep_cohorts(DIMENSION_COLUMNS, ALL_CUSTOMERS)
                )
            case "active_users_daily":
                customer_counts_df = self.sweep_customers(
                    DIMENSION_COLUMNS, ALL_CUSTOMERS, self.params.daily_start_date
                )
                live_subscriptions_df = self.sweep_subscriptions(
                    DIMENSION_COLUMNS, ALL_CUSTOMERS
                )
                rows = sum_by_group(
                    [customer_counts_df, live_subscriptions_df],
                    ["day", *DIMENSION_COLUMNS],
                )
            case _:
                raise KeyError(f"there is no model named {name}")
        return MODELS[name].conform(rows)

    # Skewed keys in the activity table

    @property
    def hot_customers(self) -> HotKeys:
        return self.extract.hot_keys["customer_id"]

    @property
    def hot_subscriptions(self) -> HotKeys:
        return self.extract.hot_keys["subscription_id"]

    # Intermediate results shared by several models. Jobs persist them when they are reused.

    @cached_property
    def spells(self) -> DataFrame:
        """Valid spells as an interval DataFrame."""
        return staging.as_spells(self.extract.activity)

    @cached_property
    def periods(self) -> DataFrame:
        """Customer periods as an interval DataFrame, including the dates of adjacent periods."""
        tolerance = self.params.gap_tolerance_days
        return merge_intervals(self.spells, CUSTOMER_KEY, tolerance, self.hot_customers)

    @cached_property
    def subscription_timelines(self) -> DataFrame:
        """Subscription timelines with distinct spell counts for each row."""
        return periods.build_timeline_with_counts(self.spells, self.hot_subscriptions)

    @cached_property
    def subscription_periods(self) -> DataFrame:
        """Subscription periods as an interval DataFrame."""
        tolerance = self.params.gap_tolerance_days
        return periods.merge_subscription_spells(self.subscription_timelines, tolerance)

    def sharing_subscription_periods(self) -> Warehouse:
        """Return a copy that reads subscription periods from a table materialised once.

        The table is bucketed, so aggregations, joins and checks by subscription don't shuffle it.
        All copies read the same table, so post-build checks don't merge the spells again.
        """
        materialised_df = self._written_subscription_periods
        warehouse = copy.copy(self)
        warehouse.subscription_periods = warehouse.subscription_timelines = (
            materialised_df
        )
        return warehouse

    @cached_property
    def _written_subscription_periods(self) -> DataFrame:
        rows = self.subscription_periods
        folder = scratch_folder(self.spark, "step")
        buckets = BucketSpec(*SUBSCRIPTION_KEY, get_shuffle_partitions(self.spark))
        location = SharedPath(self.spark, folder).qualified()
        buckets.write(rows, location)
        return buckets.read(self.spark, rows.schema, location)

    @property
    def subscription_summaries(self) -> DataFrame:
        """One row per subscription with the attributes derived from its spells."""
        return dimensions.summarise_subscriptions(
            self.subscription_timelines, self.params.gap_tolerance_days
        )

    # Customer-level and subscription-level datasets

    @property
    def coverage(self) -> DataFrame:
        """Possibly overlapping intervals covering exactly the days on which customers are live."""
        return (
            self.periods
            if periods.bridges_gaps(self.params.gap_tolerance_days)
            else self.spells
        )

    def labels(self, segment: Segment = ALL_CUSTOMERS) -> DataFrame:
        """Return the segment's registered customers with their dimensions (country and group)."""
        if self.is_stored("dim_customer"):
            return segment.select(
                self.table("dim_customer").select("customer_id", *DIMENSION_COLUMNS)
            )
        return segment.select(self._staged_labels())

    def labelled(self, rows: DataFrame, segment: Segment = ALL_CUSTOMERS) -> DataFrame:
        """Filter ``rows`` to the segment and add dimensions. Assumes few rows per customer."""
        return sort_merge_join(rows, self.labels(segment), "customer_id")

    def customer_dates(self, segment: Segment = ALL_CUSTOMERS) -> DataFrame:
        """Return ``dim_customer`` without ``first_period_end``, which avoids merging spells."""
        if self.is_stored("dim_customer"):
            return segment.select(self.table("dim_customer")).drop("first_period_end")
        dim_customer_df = dimensions.build_dim_customer(
            self.labels(segment), self.spells
        )
        return dim_customer_df.drop("first_period_end")

    def subscription_lapses(self, segment: Segment = ALL_CUSTOMERS) -> DataFrame:
        """Return ``dim_subscription`` span, live-day and lapse columns for the segment's owners."""
        if self.is_stored("dim_subscription"):
            return segment.select(self.table("dim_subscription"))
        return self._owned_by(segment, self.subscription_summaries)

    def subscription_owners(self, segment: Segment = ALL_CUSTOMERS) -> DataFrame:
        """Return the subscriptions owned by the segment's customers, or all if unfiltered."""
        if self.is_stored("dim_subscription"):
            return self.subscription_lapses(segment).select(
                *SUBSCRIPTION_KEY, *CUSTOMER_KEY
            )
        return self._owned_by(segment, periods.subscription_owners(self.spells))

    def monthly_flags(self, segment: Segment = ALL_CUSTOMERS) -> DataFrame:
        """Return the stored fact table as dimension columns, ``month`` and additive counts."""
        count_exprs = [
            F.col(flag).cast("long").alias(name)
            for name, flag in fact.METRIC_FLAG_COLUMNS.items()
        ]
        rows = segment.select(self.table("fct_customer_month"))
        return rows.select(
            *DIMENSION_COLUMNS, F.col("calendar_month").alias("month"), *count_exprs
        )

    def holders(self) -> DataFrame:
        """Return every (subscription, customer) pair in the raw data, including malformed rows."""
        return ownership.build_subscription_holders(
            self.extract.activity, self.hot_subscriptions
        )

    def holdings(self, segment: Segment = ALL_CUSTOMERS) -> DataFrame:
        """Return all subscriptions ever held by registered customers, with customer dimensions."""
        holdings_df = ownership.aggregate_holdings(self.holders())
        return salted_join(
            holdings_df, self.labels(segment), "customer_id", hot=self.hot_customers
        )

    def month_runs(
        self, last_month: int, segment: Segment = ALL_CUSTOMERS
    ) -> DataFrame:
        """Return registered customers' runs of consecutive active months, with dimensions."""
        return self.labelled(
            periods.active_month_runs(self.coverage, last_month), segment
        )

    def month_periods(self, segment: Segment = ALL_CUSTOMERS) -> DataFrame:
        """Return registered customers' periods as month-number intervals, with dimensions."""
        return self.labelled(periods.to_month_intervals(self.periods), segment)

    def holding_levels(self, last_month: int) -> DataFrame:
        """Return each customer's month intervals, split where their subscription count changes."""
        return fact.holding_levels(
            self.spells, last_month, self.params.gap_tolerance_days
        )

    # Counts for the two rollups, always recomputed. ``by`` lists the dimensions to group by.

    def sweep_cohorts(self, by: Sequence[str], segment: Segment) -> DataFrame:
        """Compute cohort size and both retention counts per ``cohort_month`` and ``tenure``."""
        return rollups.count_by_cohort(
            self.month_periods(segment), by, self.params.snapshot_month
        )

    def sweep_customers(
        self, by: Sequence[str], segment: Segment, start_date: date
    ) -> DataFrame:
        """Count live and recently active customers for each ``day`` from ``start_date`` onwards."""
        if self.periods.is_cached:
            timelines_df = self.periods
        else:
            # Dates before the lookback window can't affect the counts. Clamping them to one day
            # collapses a customer's history to one row, so their dimension values still appear.
            lookback_days = (
                self.params.active_window_days + self.params.gap_tolerance_days
            )
            cutoff_date = F.lit(start_date - timedelta(days=lookback_days))
            clamped_cols = {
                name: F.greatest(name, cutoff_date) for name in ("start", "end")
            }
            timelines_df = build_timeline(
                self.spells.withColumns(clamped_cols), CUSTOMER_KEY
            )
        enriched_df = self.labelled(timelines_df, segment)
        return rollups.count_customers_by_day(enriched_df, by, start_date, self.params)

    def sweep_subscriptions(self, by: Sequence[str], segment: Segment) -> DataFrame:
        """Count live subscriptions for each ``day`` of the daily mart, by owner dimensions."""
        is_recent = F.col("end") >= self.params.daily_start_date
        if self.is_stored("dim_subscription"):
            timelines_df = self._recent_subscription_timelines()
            dimensions_df = segment.select(
                self.table("dim_subscription").select(
                    *SUBSCRIPTION_KEY, *DIMENSION_COLUMNS
                )
            )
            enriched_df = sort_merge_join(
                timelines_df.filter(is_recent), dimensions_df, "subscription_id"
            )
        else:
            timelines_df = periods.build_timeline_with_owner(
                self.spells, self.hot_subscriptions
            )
            recent_df = timelines_df.filter(is_recent)
            dimensions_df = self.labels(segment)
            enriched_df = salted_join(
                recent_df, dimensions_df, "customer_id", hot=self.hot_customers
            )
        return rollups.count_subscriptions_by_day(enriched_df, by, self.params)

    def _recent_subscription_timelines(self) -> DataFrame:
        """Reuse materialised periods, or build timelines from spells that affect the daily mart."""
        if self.subscription_timelines is self.subscription_periods:
            return self.subscription_periods
        cutoff_date = self.params.daily_start_date - timedelta(
            days=self.params.gap_tolerance_days
        )
        recent_spells_df = self.spells.filter(F.col("end") >= cutoff_date)
        return build_timeline(
            recent_spells_df, SUBSCRIPTION_KEY, self.hot_subscriptions
        )

    def _owned_by(self, segment: Segment, subscriptions_df: DataFrame) -> DataFrame:
        if segment.is_everyone:
            return subscriptions_df
        customers_df = self.labels(segment)
        return salted_join(
            subscriptions_df,
            customers_df,
            "customer_id",
            "left_semi",
            self.hot_customers,
        )

    def _staged_labels(self) -> DataFrame:
        return dimensions.enrich_customers(
            self.table("stg_customers"), self.table("stg_acq_orders")
        )
