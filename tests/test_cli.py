"""Test the CLI end to end, from an extract's initial build to the next incremental load."""

import pytest

from holdfast.cli import CHECKS_FAILED, NOT_BUILT, main
from holdfast.definitions import build_definition_sql
from holdfast.plans.quarantine import get_clean_extract_path
from holdfast.reports import REPORTS, STREAMS
from tests.support import assert_matches_sql, collect_rows, spell, write_extract


def test_build_check_upsert_and_report(spark, odd, tmp_path, capsys):
    common_args = [
        "--source",
        odd,
        "--target",
        str(tmp_path / "marts"),
        "--database",
        "from_cli",
    ]
    assert main(["build", *common_args, "--gate", "strict"]) == CHECKS_FAILED
    assert main(["dashboard", *common_args]) == NOT_BUILT
    assert main(["build", *common_args]) == 0
    assert main(["check", *common_args, "--select", "cohort_retention"]) == 0
    preview_args = ["--preview", "1000"]
    assert (
        main(["check", *common_args, "--select", "activity", "--rows", *preview_args])
        == CHECKS_FAILED
    )
    assert '"from_date":null' in capsys.readouterr().out

    assert (
        main(
            [
                "upsert",
                *common_args,
                "--delivery",
                odd,
                "--next-snapshot-date",
                "2024-09-16",
            ]
        )
        == 0
    )
    for mart in ("fct_customer_month", "cohort_retention", "active_users_daily"):
        assert_matches_sql(
            spark.table(f"from_cli.{mart}"), build_definition_sql(f"next_{mart}"), odd
        )

    common_args += ["--applied", odd, "--snapshot-date", "2024-09-16"]
    output = str(tmp_path / "report")
    assert main(["report", "monthly_metrics", *common_args, "--output", output]) == 0
    assert_matches_sql(
        spark.read.parquet(output), build_definition_sql("next_monthly_metrics"), odd
    )
    assert main(["catalog", *common_args, "--output", str(tmp_path / "catalog")]) == 0
    assert spark.read.parquet(str(tmp_path / "catalog")).count() == 49
    capsys.readouterr()
    assert (
        main(["ask", "SELECT max(day) FROM metric_daily", *common_args, *preview_args])
        == 0
    )
    assert "2024-09-16" in capsys.readouterr().out
    assert main(["superseded", "--target", str(tmp_path / "marts")]) == 0
    assert capsys.readouterr().out.count("/v0000000001-") == 5


def test_advances_clean_extract_snapshot_with_empty_delivery(spark, empty, tmp_path):
    activity = [spell(1, 10, "08-01", "09-05"), spell(2, 20, "08-01", "08-02")]
    raw_dir = write_extract(
        tmp_path / "raw", customers=[(1, "Valdoria")], activity=activity
    )
    target = str(tmp_path / "marts")
    output = str(tmp_path / "snapshots")
    assert main(["quarantine", "--source", raw_dir, "--target", target]) == 0

    path_args = [
        "--source",
        get_clean_extract_path(spark, target),
        "--target",
        target,
        "--output",
        output,
    ]
    assert (
        main(
            [
                "advance",
                *path_args,
                "--delivery",
                empty,
                "--next-snapshot-date",
                "2024-09-16",
            ]
        )
        == 0
    )
    latest_df = spark.read.parquet(output).filter("snapshot_date = DATE '2024-09-16'")
    assert collect_rows(latest_df, "model", "row_count", "inserted", "updated") == [
        ("active_users_daily", 625, 31, 0),
        ("cohort_retention", 2, 1, 0),
        ("dim_customer", 1, 0, 0),
        ("dim_subscription", 1, 0, 1),
        ("fct_customer_month", 2, 1, 0),
    ]


def test_large_result_is_written_without_truncation(spark, odd, capsys):
    assert main(["report", "active_users_daily_total", "--source", odd]) == 0
    row_count, output_dir = capsys.readouterr().out.strip().split(" rows in ")
    assert row_count == "594"
    assert_matches_sql(
        spark.read.parquet(output_dir),
        build_definition_sql("active_users_daily_total"),
        odd,
    )


def test_list_option_accepts_empty_value(spark, odd, capsys):
    options = ["--set", "skip_months", "", "--preview", "1000"]
    assert main(["report", "monthly_churn", "--source", odd, *options]) == 0
    assert "2019-02-01" in capsys.readouterr().out


def test_report_option_types_are_inferred_from_defaults(spark, odd, tmp_path):
    command = [
        "report",
        "cohort_heatmap",
        "--source",
        odd,
        "--output",
        str(tmp_path / "report"),
    ]
    assert (
        main(
            [
                *command,
                "--set",
                "max_tenure",
                "2",
                "--set",
                "first_cohort",
                "1960-01-01",
            ]
        )
        == 0
    )
    heatmap_df = spark.read.parquet(str(tmp_path / "report"))
    assert (
        heatmap_df.columns[-1] == "m2"
        and heatmap_df.filter("year(cohort_month) = 1968").count() == 2
    )
    with pytest.raises(SystemExit, match="max_tenure"):
        main([*command, "--set", "tenure", "2"])


def test_stream_command(spark, odd, tmp_path, capsys):
    path_args = ["--source", odd, "--target", str(tmp_path)]
    assert main(["stream", "stream_load_monitor", *path_args, "--preview", "5"]) == 0
    assert "2024-08-17" in capsys.readouterr().out


def test_list_command_describes_every_job(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(REPORTS) + len(STREAMS)
    assert all(line.endswith(".") for line in lines)
