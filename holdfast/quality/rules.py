"""Data quality check definitions for sources and models. Each check returns its failing rows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import month_number
from holdfast.models.periods import as_intervals
from holdfast.models.specs import MODELS
from holdfast.operators.coverage import single_bit_mask
from holdfast.operators.joins import LookupTable, salted_join
from holdfast.operators.overlaps import list_overlaps

TableLoader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class RowCheck:
    """A row-level check. All of a table's row checks share one scan."""

    table: str
    name: str
    column: str
    fails_if: str

    def failing_rows(self, load_table: TableLoader) -> DataFrame:
        return load_table(self.table).filter(self.fails_if)


@dataclass(frozen=True)
class UniqueCheck:
    """A uniqueness check that fails once per duplicated key. Nulls are treated as equal."""

    table: str
    key: tuple[str, ...]
    name = "unique"
    column = ""

    def failing_rows(self, load_table: TableLoader) -> DataFrame:
        grouped = self.suspects(load_table(self.table)).groupBy(*self.key)
        return grouped.agg(F.count("*").alias("copies")).filter(F.col("copies") > 1)

    def suspects(self, df: DataFrame) -> DataFrame:
        """Return the candidate rows to check for duplicates."""
        return df


class UniquePerMonthCheck(UniqueCheck):
    """A uniqueness check on (id, month) that avoids shuffling the entire monthly fact table."""

    def suspects(self, df: DataFrame) -> DataFrame:
        """Find candidate duplicates using a bitmap with one bit per month.

        An id with as many set bits as rows has no duplicates.
        """
        id_column = self.key[0]
        month = month_number(self.key[1])
        month_bit = single_bit_mask(F.pmod(month, 64))
        blocks = df.groupBy(id_column, F.floor(month / 64)).agg(
            F.count("*").eqNullSafe(F.bit_count(F.bit_or(month_bit))).alias("is_sound")
        )
        candidate_ids = LookupTable.of_keys(
            blocks.filter(~F.col("is_sound")), id_column
        )
        return candidate_ids.matching(df).unionByName(
            df.filter(F.col(id_column).isNull())
        )


@dataclass(frozen=True)
class RelationshipCheck:
    """A referential integrity check.

    Fails for each row whose non-null ``column`` value is missing from that column in the parent.
    """

    table: str
    column: str
    parent: str
    name = "relationships"

    def failing_rows(self, load_table: TableLoader) -> DataFrame:
        child_df = load_table(self.table).select(*MODELS[self.table].key, self.column)
        parent_df = load_table(self.parent).select(self.column)
        return salted_join(
            child_df.dropna(subset=self.column), parent_df, self.column, "left_anti"
        )


@dataclass(frozen=True)
class NoOverlapCheck:
    """A check that fails for each pair of periods with the same id overlapping by a day or more."""

    table: str
    id_column: str
    name = "no_overlap"
    column = ""

    def failing_rows(self, load_table: TableLoader) -> DataFrame:
        return list_overlaps(as_intervals(load_table(self.table)), self.id_column)


Check = RowCheck | UniqueCheck | RelationshipCheck | NoOverlapCheck

_REQUIRED_COLUMNS = {
    "customers": ["customer_id", "customer_country"],
    "acq_orders": ["customer_id"],
    "activity": ["customer_id", "subscription_id", "from_date", "to_date"],
    "stg_customers": ["customer_id", "country"],
    "stg_acq_orders": ["customer_id", "acq_taxonomy"],
    "stg_activity": ["customer_id", "subscription_id", "from_date", "to_date"],
    "customer_periods": [
        "customer_id",
        "period_index",
        "subscription_period_start",
        "subscription_period_end",
    ],
    "subscription_periods": [
        "subscription_id",
        "customer_id",
        "period_index",
        "active_period_start",
        "active_period_end",
    ],
    "dim_customer": ["customer_id", "country", "acq_taxonomy", "is_ever_active"],
    "dim_subscription": [
        "subscription_id",
        "customer_id",
        "country",
        "acq_taxonomy",
        "subscription_start_date",
        "subscription_end_date",
    ],
    "fct_customer_month": [
        "customer_id",
        "calendar_month",
        "months_since_acquisition",
        "has_active_subscription",
        "has_continuous_active_subscription",
    ],
    "active_users_daily": ["day"],
}

_ACCEPTED_RANGES = [
    ("fct_customer_month", "months_since_acquisition", ">= 0"),
    ("cohort_retention", "never_churned_retention", "BETWEEN 0 AND 1"),
    ("cohort_retention", "total_retention", "BETWEEN 0 AND 1"),
]

# Total retention includes never-churned customers, so it can't be the smaller count.
TOTAL_BELOW_SURVIVAL = "retained_total < retained_never_churned"

CHECKS: tuple[Check, ...] = (
    *[
        RowCheck(table, "not_null", column, f"{column} IS NULL")
        for table, columns in _REQUIRED_COLUMNS.items()
        for column in columns
    ],
    *[
        RowCheck(table, "accepted_range", column, f"NOT ({column} {condition})")
        for table, column, condition in _ACCEPTED_RANGES
    ],
    RowCheck("cohort_retention", "total_ge_survival", "", TOTAL_BELOW_SURVIVAL),
    UniqueCheck("customers", ("customer_id",)),
    UniqueCheck("acq_orders", ("customer_id",)),
    *[
        (UniquePerMonthCheck if model.name == "fct_customer_month" else UniqueCheck)(
            model.name, model.key
        )
        for model in MODELS.values()
        if model.key
    ],
    RelationshipCheck("dim_subscription", "customer_id", parent="dim_customer"),
    NoOverlapCheck("customer_periods", "customer_id"),
    NoOverlapCheck("subscription_periods", "subscription_id"),
)
