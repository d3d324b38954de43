"""Model specifications: layer, key, upstream dependencies, schema and descriptions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STAGING = "staging"
INTERMEDIATE = "intermediate"
MARTS = "marts"


@dataclass(frozen=True, eq=False)
class ModelSpec:
    """The schema and metadata of a published model.

    ``columns`` maps each name to its type and description. ``parameters`` lists the ``Params``
    fields that the output depends on; changing other fields doesn't invalidate a stored table.
    """

    name: str
    layer: str
    description: str
    key: tuple[str, ...]
    parents: tuple[str, ...]
    columns: dict[str, tuple[str, str]]
    parameters: tuple[str, ...] = ()

    @property
    def is_mart(self) -> bool:
        return self.layer == MARTS

    @property
    def merge_key(self) -> str | None:
        """The id column used to merge incremental batches into the table, or None for rollups."""
        return next((name for name in self.key if name.endswith("_id")), None)

    def conform(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select and cast the model's columns, attach their comments and append ``extra_columns``."""
        model_columns = [
            F.col(name).cast(data_type).alias(name, metadata={"comment": description})
            for name, (data_type, description) in self.columns.items()
        ]
        return df.select(*model_columns, *extra_columns)


_COUNTRY_COLUMN = ("string", "The customer's market, exactly as the source spells it.")
_GROUP_COLUMN = (
    "string",
    "The customer's acquisition group; 'Unknown' if attribution is missing.",
)
_COHORT_COLUMN = (
    "date",
    "First day of the month in which the customer's earliest spell starts.",
)

_MODELS = (
    ModelSpec(
        name="stg_customers",
        layer=STAGING,
        description="Registered customers under the column names that the models use.",
        key=("customer_id",),
        parents=("customers",),
        columns={
            "customer_id": ("bigint", "The registered customer."),
            "country": _COUNTRY_COLUMN,
        },
    ),
    ModelSpec(
        name="stg_acq_orders",
        layer=STAGING,
        description="One acquisition group for each customer who has an acquisition row.",
        key=("customer_id",),
        parents=("acq_orders",),
        columns={
            "customer_id": ("bigint", "The acquired customer, registered or not."),
            "acq_taxonomy": _GROUP_COLUMN,
        },
    ),
    ModelSpec(
        name="stg_activity",
        layer=STAGING,
        description="Spells whose two dates are present and in order. Repeated rows are kept.",
        key=(),
        parents=("activity",),
        columns={
            "customer_id": (
                "bigint",
                "The customer who held the subscription in this spell.",
            ),
            "subscription_id": (
                "bigint",
                "The subscription, which can have many spells.",
            ),
            "from_date": ("date", "First live day."),
            "to_date": ("date", "Last live day."),
        },
    ),
    ModelSpec(
        name="customer_periods",
        layer=INTERMEDIATE,
        description="Each customer's spells, over all subscriptions, merged into unbroken periods.",
        key=("customer_id", "period_index"),
        parents=("stg_activity",),
        parameters=("gap_tolerance_days",),
        columns={
            "customer_id": ("bigint", "The customer, registered or not."),
            "period_index": (
                "bigint",
                "Position among the customer's periods, from 1.",
            ),
            "subscription_period_start": ("date", "First day of the period."),
            "subscription_period_end": (
                "date",
                "Last day of the period; may follow the snapshot.",
            ),
            "is_first_subscription_period": (
                "boolean",
                "Whether no period precedes this one.",
            ),
        },
    ),
    ModelSpec(
        name="subscription_periods",
        layer=INTERMEDIATE,
        description="Each subscription's spells merged into unbroken periods, exposing its lapses.",
        key=("subscription_id", "period_index"),
        parents=("stg_activity",),
        parameters=("gap_tolerance_days",),
        columns={
            "subscription_id": ("bigint", "The subscription."),
            "customer_id": (
                "bigint",
                "The smallest customer id in the period's spells.",
            ),
            "period_index": (
                "bigint",
                "Position among the subscription's periods, from 1.",
            ),
            "active_period_start": ("date", "First day of the period."),
            "active_period_end": (
                "date",
                "Last day of the period; may follow the snapshot.",
            ),
            "spell_count": ("bigint", "Distinct spells that the period is made of."),
            "is_first_active_period": (
                "boolean",
                "Whether no period precedes this one.",
            ),
        },
    ),
    ModelSpec(
        name="dim_customer",
        layer=MARTS,
        description="Every registered customer, also the never active, with labels and key dates.",
        key=("customer_id",),
        parents=("stg_customers", "stg_acq_orders", "customer_periods"),
        parameters=("gap_tolerance_days",),
        columns={
            "customer_id": ("bigint", "The registered customer."),
            "country": _COUNTRY_COLUMN,
            "acq_taxonomy": _GROUP_COLUMN,
            "first_activation_date": (
                "date",
                "Earliest live day; null without a spell.",
            ),
            "cohort_month": _COHORT_COLUMN,
            "last_active_date": ("date", "Latest live day; null without a spell."),
            "first_period_end": (
                "date",
                "Last day before the first churn; null without a spell.",
            ),
            "is_ever_active": (
                "boolean",
                "Whether the customer has a spell, even a future one.",
            ),
        },
    ),
    ModelSpec(
        name="dim_subscription",
        layer=MARTS,
        description=(
            "Every subscription with a spell. Its start and end enclose any lapses, so use "
            "subscription_periods to ask whether it was live on a day."
        ),
        key=("subscription_id",),
        parents=("subscription_periods", "dim_customer"),
        parameters=("gap_tolerance_days", "snapshot_date"),
        columns={
            "subscription_id": ("bigint", "The subscription."),
            "customer_id": (
                "bigint",
                "The owner: the smallest customer id in its spells.",
            ),
            "country": (
                "string",
                "The owner's market; null if the owner isn't registered.",
            ),
            "acq_taxonomy": (
                "string",
                "The owner's group; null if the owner isn't registered.",
            ),
            "subscription_start_date": ("date", "Earliest live day."),
            "subscription_end_date": ("date", "Latest live day."),
            "lifespan_days": (
                "bigint",
                "Days from start through end, lapses included.",
            ),
            "active_days": ("bigint", "Days inside the subscription's periods."),
            "gap_days": (
                "bigint",
                "Days between its periods; above 0 if it ever lapsed.",
            ),
            "longest_gap_days": (
                "bigint",
                "Length of its longest lapse; 0 without one.",
            ),
            "active_period_count": (
                "bigint",
                "Its periods; a back-to-back renewal can add one.",
            ),
            "spell_count": ("bigint", "Its distinct spells."),
            "is_first_subscription": (
                "boolean",
                "The owner's earliest; the lowest id wins ties.",
            ),
            "is_live_at_snapshot": (
                "boolean",
                "Whether it ends on or after the snapshot date.",
            ),
        },
    ),
    ModelSpec(
        name="fct_customer_month",
        layer=MARTS,
        description=(
            "Every registered customer in every month from their cohort through the partial "
            "snapshot month, active or not."
        ),
        key=("customer_id", "calendar_month"),
        parents=("dim_customer",),
        parameters=("gap_tolerance_days", "snapshot_date"),
        columns={
            "customer_id": ("bigint", "The registered customer."),
            "calendar_month": ("date", "First day of the month observed."),
            "cohort_month": _COHORT_COLUMN,
            "months_since_acquisition": (
                "bigint",
                "Tenure in months; 0 in the cohort month.",
            ),
            "has_active_subscription": (
                "boolean",
                "Live on some day of the month; gives MAU.",
            ),
            "has_continuous_active_subscription": (
                "boolean",
                "Whether the first period reaches into the month; gives never-churned retention.",
            ),
            "active_subscription_count": (
                "bigint",
                "Distinct subscriptions live in the month. A customer counts once regardless.",
            ),
            "country": _COUNTRY_COLUMN,
            "acq_taxonomy": _GROUP_COLUMN,
            "is_new_customer": ("boolean", "Whether this is the cohort month."),
            "has_reactivated_subscription_this_month": (
                "boolean",
                "Active again after at least one inactive month.",
            ),
            "has_churned_this_month": (
                "boolean",
                "Inactive, but active the month before.",
            ),
        },
    ),
    ModelSpec(
        name="cohort_retention",
        layer=MARTS,
        description=(
            "Retention by cohort, country, group and tenure, for customers with a country. To "
            "pool rows, divide summed counts; never average the rates."
        ),
        key=("cohort_month", "country", "acq_taxonomy", "tenure"),
        parents=("fct_customer_month",),
        parameters=("gap_tolerance_days", "snapshot_date"),
        columns={
            "cohort_month": _COHORT_COLUMN,
            "country": _COUNTRY_COLUMN,
            "acq_taxonomy": _GROUP_COLUMN,
            "tenure": ("bigint", "Calendar months since the cohort month."),
            "cohort_size": (
                "bigint",
                "Customers in the cohort; the same at every tenure.",
            ),
            "retained_never_churned": (
                "bigint",
                "Those whose first period reaches the month.",
            ),
            "retained_total": (
                "bigint",
                "Those active in the month, win-backs included.",
            ),
            "never_churned_retention": (
                "double",
                "Share that never churned; it never rises.",
            ),
            "total_retention": (
                "double",
                "Share that is active; win-backs can make it rise.",
            ),
        },
    ),
    ModelSpec(
        name="active_users_daily",
        layer=MARTS,
        description=(
            "Daily activity by country and group. Counts are 0 where the country is null, and "
            "run low in the last weeks before the snapshot."
        ),
        key=("day", "country", "acq_taxonomy"),
        parents=("dim_subscription",),
        parameters=(
            "gap_tolerance_days",
            "snapshot_date",
            "active_window_days",
            "daily_start_date",
        ),
        columns={
            "day": ("date", "The day observed."),
            "country": _COUNTRY_COLUMN,
            "acq_taxonomy": _GROUP_COLUMN,
            "daily_active_customers": ("bigint", "Customers live on the day."),
            "active_customers_32d": (
                "bigint",
                "Customers live in the active window ending on the day; 32 days unless overridden.",
            ),
            "live_subscriptions": (
                "bigint",
                "Subscriptions live on the day, by their owner.",
            ),
        },
    ),
)

# Models are listed in dependency order.
MODELS = {model.name: model for model in _MODELS}
MART_NAMES = tuple(model.name for model in _MODELS if model.is_mart)
