"""Ad hoc SQL over the documented marts, for analysts and agents.

In addition to the ten models, queries can read *metric views*, named ``metric_*``. Each encodes a
standard metric definition, such as excluding the partial month or weighting by cohort size, so that
queries don't have to repeat it. :func:`describe_views` lists the available views and columns.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.metrics import active_users, cohorts, monthly, overview
from holdfast.models.specs import MODELS
from holdfast.operators.totals import union_all
from holdfast.params import DEFAULT_PARAMS, Params
from holdfast.plans.build import ensure_built
from holdfast.session import create_small_df
from holdfast.sources.catalog import get_description, publish_view
from holdfast.warehouse import Source, Warehouse

METRIC_VIEWS: dict[str, tuple[Callable[[SparkSession, Warehouse], DataFrame], str]] = {
    "metric_monthly": (
        monthly.monthly_metrics,
        "Active, new, churned and reactivated customers. Complete months only.",
    ),
    "metric_mau_by_country": (
        monthly.mau_by_country,
        "Customers live on any day of the month, each counted once. Complete months only.",
    ),
    "metric_churn": (
        partial(monthly.monthly_churn, skip_months=()),
        "Share of last month's active customers who are inactive. Counts customers, not revenue.",
    ),
    "metric_activation": (
        overview.activation_by_group,
        "Share of registered customers who ever subscribed. The others never count as churn.",
    ),
    "metric_retention": (
        cohorts.retention_curve_by_group,
        "First-year retention pooled by cohort size. Later tenures hold only the older cohorts.",
    ),
    "metric_quarter_retention": (
        cohorts.quarter_cohort_curves,
        "Retention of quarterly cohorts. Total retention includes win-backs and can rise.",
    ),
    "metric_daily": (
        active_users.active_users_daily_total,
        "Daily activity of customers with a country. The last active window is under-counted.",
    ),
}

# Column descriptions shared by all metric views.
METRIC_COLUMNS = {
    "day": "The day observed.",
    "month": "First day of a complete calendar month.",
    "country": "The customers' market, exactly as the source spells it.",
    "acq_taxonomy": "The customers' acquisition group; 'Unknown' if attribution is missing.",
    "mau": "Registered customers who were live on at least one day of the month.",
    "mau_survival": "Those of them whose first period reaches into the month.",
    "new_customers": "Customers whose first spell starts in the month.",
    "churned": "Customers who were active in the month before, but not in this one.",
    "reactivated": "Customers who are active again after at least one inactive month.",
    "active_prev": "Customers who were active in the month before.",
    "retained": "Those of them who are active in this month too.",
    "churn_rate": "1 - retained / active_prev. To pool months, divide the summed counts.",
    "retention_rate": "retained / active_prev.",
    "registered": "Registered customers, also those who never subscribed.",
    "ever_active": "Those with at least one spell.",
    "never_active": "Those without any.",
    "activation_rate": "ever_active / registered.",
    "cohort_quarter": "First day of the quarter in which the customers' first spell starts.",
    "tenure": "Calendar months since the month of the first spell, from 0.",
    "cohort_size": "Customers with a country whose cohort has reached the tenure.",
    "never_churned": "Share of cohort_size whose first period reaches the tenure.",
    "total": "Share of cohort_size that is active at the tenure, win-backs included.",
    "dau": "Customers who were live on the day.",
    "active_window": "Customers who were live in the active window that ends on the day.",
    "live_subscriptions": "Subscriptions that were live on the day.",
}

# Example business questions and the SQL that answers them.
EXAMPLE_QUESTIONS = {
    "What was MAU in the latest complete month, by country?": """
        SELECT country AS subject, mau AS value
        FROM metric_mau_by_country
        WHERE month = add_months(trunc(:snapshot_date, 'month'), -1)
    """,
    "How did each group's cohort of the first quarter of last year survive its first year?": """
        SELECT concat(acq_taxonomy, ' at month ', tenure) AS subject, never_churned AS value
        FROM metric_quarter_retention
        WHERE cohort_quarter = add_months(trunc(:snapshot_date, 'year'), -12) AND tenure <= 12
    """,
    "Which group retains best after twelve months?": """
        SELECT acq_taxonomy AS subject, never_churned AS value
        FROM metric_retention
        WHERE tenure = 12
    """,
    "What share of each group's registered customers ever subscribed?": """
        SELECT acq_taxonomy AS subject, activation_rate AS value FROM metric_activation
    """,
    "How many customers were live on each of the last 90 days?": """
        SELECT string(day) AS subject, dau AS value
        FROM metric_daily
        WHERE day > date_sub(:snapshot_date, 90)
    """,
    "How many subscriptions did an active customer hold in the latest complete month?": """
        SELECT acq_taxonomy AS subject, sum(active_subscription_count) / count(*) AS value
        FROM fct_customer_month
        WHERE has_active_subscription
          AND calendar_month = add_months(trunc(:snapshot_date, 'month'), -1)
        GROUP BY acq_taxonomy
    """,
    "What share of their lifespan were subscriptions really live, by country?": """
        SELECT country AS subject, sum(active_days) / sum(lifespan_days) AS value
        FROM dim_subscription
        GROUP BY country
    """,
}


def publish_views(warehouse: Warehouse) -> None:
    """Register the warehouse's models and the metric views in its Spark session."""
    for name in MODELS:
        warehouse.publish(name)
    for name, (report, description) in METRIC_VIEWS.items():
        df = report(warehouse.spark, warehouse)
        commented_cols = [
            F.col(column).alias(column, metadata={"comment": METRIC_COLUMNS[column]})
            for column in df.columns
        ]
        publish_view(name, df.select(*commented_cols), description)


def describe_views(warehouse: Warehouse) -> DataFrame:
    """List every queryable view and column with its description."""
    publish_views(warehouse)
    spark = warehouse.spark
    views = {name: spark.table(name) for name in (*MODELS, *METRIC_VIEWS)}
    rows = [
        (
            name,
            get_description(view),
            column,
            dtype,
            view.schema[column].metadata.get("comment"),
        )
        for name, view in views.items()
        for column, dtype in view.dtypes
    ]
    schema = "view string, purpose string, column_name string, data_type string, meaning string"
    return create_small_df(spark, rows, schema)


def run_query(warehouse: Warehouse, sql: str, **query_params: object) -> DataFrame:
    """Run a SQL query, binding ``:snapshot_date`` and any ``query_params`` as named parameters."""
    publish_views(warehouse)
    return _run_read_only_query(warehouse, sql, query_params)


def adhoc_mart_questions(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    params: Params = DEFAULT_PARAMS,
    questions: Mapping[str, str] = EXAMPLE_QUESTIONS,
) -> DataFrame:
    """Run a set of SQL queries on the built marts and union the results, regardless of schema.

    Each result row becomes a row of ``question`` and ``answer``, a JSON object. To get a single
    result with its original schema, use :func:`run_query`.
    """
    warehouse = ensure_built(Warehouse.of(spark, source, params, target))
    publish_views(warehouse)
    answer_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias(
        "answer"
    )
    result_dfs = [
        _run_read_only_query(warehouse, sql, {}).select(
            F.lit(question).alias("question"), answer_json
        )
        for question, sql in questions.items()
    ]
    return union_all(
        [create_small_df(spark, [], "question string, answer string"), *result_dfs]
    )


def _run_read_only_query(
    warehouse: Warehouse, sql: str, query_params: Mapping[str, object]
) -> DataFrame:
    """Run the SQL as a subquery so that Spark rejects DDL and DML.

    This guards against mistakes. It is not a substitute for storage-level access control.
    """
    bound_params = {"snapshot_date": warehouse.params.snapshot_date, **query_params}
    return warehouse.spark.sql(
        f"SELECT * FROM (\n{sql.strip().rstrip(';')}\n)", args=bound_params
    )
