"""Test materialised dashboard panels and ad hoc queries."""

import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter

from holdfast import Params
from holdfast.definitions import prepend_definitions
from holdfast.plans import questions
from holdfast.plans.dashboard import Dashboard, dashboard_refresh
from tests.support import (
    assert_matches_sql,
    day,
    get_physical_plan,
    collect_rows,
)


def test_refresh_scans_fact_table_and_raw_activity_once(
    built, monkeypatch, spark_setting
):
    def spy_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    spark_setting("spark.sql.maxMetadataStringLength", "1000")
    plans = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    Dashboard(built, max_tenure=2).refresh()
    for table in ("/fct_customer_month/", "/activity.parquet"):
        assert "".join(plans).count(table) == 1


def test_refresh_rejects_marts_from_different_snapshot(built):
    with pytest.raises(LookupError, match="fct_customer_month"):
        Dashboard(built.changed(params=Params(day("09-16")))).refresh()


def test_query_can_join_models_to_metric_views_and_bind_parameters(built, odd):
    result_df = questions.run_query(
        built,
        """
        SELECT month, mau, count(*) AS joined
        FROM metric_monthly JOIN dim_customer ON cohort_month = month
        WHERE country = :country AND month < :snapshot_date
        GROUP BY ALL;
        """,
        country="d'Or",
    )
    expected_sql = (
        "-- uses: monthly_metrics, dim_customer\n"
        "SELECT month, mau, count(*) AS joined FROM monthly_metrics "
        "JOIN dim_customer ON cohort_month = month AND country = 'd''Or' GROUP BY ALL"
    )
    assert_matches_sql(result_df, prepend_definitions(expected_sql), odd)


@pytest.mark.parametrize(
    "statement",
    [
        "DROP VIEW dim_customer",
        "SELECT 1); DROP VIEW dim_customer; (SELECT 1",
        "SET x = 1",
    ],
)
def test_queries_are_read_only(spark, built, statement):
    with pytest.raises(AnalysisException):
        questions.run_query(built, statement)
    assert spark.catalog.tableExists("dim_customer")


def test_combines_query_results_with_conflicting_schemas(spark, built):
    queries = {
        "How many?": "SELECT count(*) AS answer FROM dim_customer WHERE customer_id = 112",
        "Where?": "SELECT country AS answer, cohort_month AS question FROM dim_customer "
        "WHERE customer_id = 112",
        "Launch?": "SELECT month FROM metric_churn WHERE month = DATE '2019-02-01'",
    }
    assert collect_rows(
        questions.adhoc_mart_questions(spark, built, questions=queries)
    ) == [
        ("How many?", '{"answer":1}'),
        ("Launch?", '{"month":"2019-02-01"}'),
        ("Where?", '{"answer":"Never active","question":null}'),
    ]


def test_all_views_and_columns_have_descriptions(built):
    descriptions = collect_rows(
        questions.describe_views(built), "view", "purpose", "meaning"
    )
    assert {"fct_customer_month", *questions.METRIC_VIEWS} <= {
        view for view, _, _ in descriptions
    }
    assert all(
        view_comment and column_comment
        for _, view_comment, column_comment in descriptions
    )
