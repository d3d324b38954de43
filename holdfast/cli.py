"""Command-line interface. A command handler returns True if data quality checks failed."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame

from holdfast.models.specs import MODELS
from holdfast.params import ALL, ALL_CUSTOMERS, Params, Segment
from holdfast.plans import (
    audit,
    build,
    dashboard,
    deliveries,
    quarantine,
    questions,
    upsert,
)
from holdfast.quality.checks import CHECKED_TABLES, run_checks
from holdfast.reports import REPORTS, STREAMS, summary
from holdfast.session import get_session, scratch_folder
from holdfast.sources.extract import Extract
from holdfast.sources.store import MissingTableError, TableStore
from holdfast.streaming.runner import TriggerConfig
from holdfast.warehouse import Warehouse

log = logging.getLogger("holdfast")

Arguments = argparse.Namespace

# Exit codes that a scheduler can distinguish from a crash (1) or a usage error (2).
CHECKS_FAILED = 3
NOT_BUILT = 4

# String parsers, keyed by the type of the option's default value.
_ARG_PARSERS = {int: int, float: float, str: str, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return CHECKS_FAILED if args.run(args) else 0
    except MissingTableError as error:
        log.error("%s", error)
        return NOT_BUILT


def _build(args: Arguments) -> bool:
    """Publish the views and write the marts."""
    warehouse = _warehouse_from_args(args)
    report = build.build_warehouse(
        warehouse, args.select, resume=args.resume, gate=args.gate
    )
    _write_result(report.to_frame(warehouse.spark), args)
    return report.failed


def _quarantine(args: Arguments) -> bool:
    """Quarantine source rows that fail the checks and build from the valid rows."""
    build_results = quarantine.build_quarantined(
        get_session(), args.source, args.target, _params_from_args(args)
    )
    _write_result(build_results, args)
    log.info(
        "the clean extract is in %s",
        quarantine.get_clean_extract_path(get_session(), args.target),
    )
    return not build_results.filter("failed_checks > 0").isEmpty()


def _check(args: Arguments) -> bool:
    """Run the declared data quality checks on a built warehouse."""
    report = run_checks(_warehouse_from_args(args), args.select)
    _write_result(report.all_failing_rows() if args.rows else report.results(), args)
    return report.failed


def _catalog(args: Arguments) -> None:
    """Write and output a catalog of mart columns with their type, description and completeness."""
    _write_result(audit.write_catalog(_warehouse_from_args(args)), args)


def _dashboard(args: Arguments) -> None:
    """Refresh the stored dashboard panels for one segment."""
    segment = Segment(args.country, args.group)
    _write_result(
        dashboard.Dashboard(
            _warehouse_from_args(args), segment, args.max_tenure
        ).refresh(),
        args,
    )


def _upsert(args: Arguments) -> None:
    """Upsert a delivery into the stored marts."""
    warehouse = _warehouse_from_args(args)
    delivery = Extract.read_delivery(warehouse.spark, args.delivery)
    _write_result(
        upsert.Upsert(warehouse, delivery, args.next_snapshot_date).all_marts(), args
    )


def _upsert_next(args: Arguments) -> None:
    """Upsert the next delivery in a sequence, tracking applied deliveries in the target."""
    spark = get_session()
    delivery = deliveries.Delivery(args.delivery)
    deliveries.start_chain(spark, args.source, args.target, _params_from_args(args))
    _write_result(
        deliveries.apply_delivery(
            spark, delivery, args.next_snapshot_date, args.target
        ),
        args,
    )


def _list_superseded(args: Arguments) -> None:
    """List the directories of superseded table versions."""
    print(*TableStore(get_session(), args.target).superseded_folders(), sep="\n")


def _stream(args: Arguments) -> None:
    """Run a streaming job that updates a table as new files arrive."""
    job = STREAMS[args.name]
    options = (
        {"params": _params_from_args(args)}
        if "params" in inspect.signature(job).parameters
        else {}
    )
    trigger_config = TriggerConfig(args.files_per_batch, args.poll_interval)
    _write_result(
        job(get_session(), args.source, args.target, trigger_config, **options), args
    )


def _report(args: Arguments) -> None:
    """Run one report, using the target's stored marts when available."""
    report = REPORTS[args.name]
    segment = Segment(args.country, args.group)
    defaults = {
        name: param.default
        for name, param in inspect.signature(report).parameters.items()
    }
    options = {} if segment == ALL_CUSTOMERS else {"segment": segment}
    if options and "segment" not in defaults:
        raise SystemExit(f"{args.name} can't be filtered by country or group")
    option_parsers = {
        name: parse
        for name, value in defaults.items()
        if (parse := _get_arg_parser(value))
    }
    for name, text in args.set:
        if name not in option_parsers:
            raise SystemExit(
                f"{args.name} has no option {name}; it has {sorted(option_parsers)}"
            )
        options[name] = option_parsers[name](text)
    warehouse = _warehouse_from_args(args)
    _write_result(report(warehouse.spark, warehouse, **options), args)


def _get_arg_parser(default: object) -> Callable[[str], object] | None:
    """Return the parser for this default's type, if any. Lists are comma-separated and may be empty."""
    if (
        isinstance(default, tuple)
        and default
        and (parse := _get_arg_parser(default[0]))
    ):
        return lambda text: tuple(parse(part) for part in text.split(",") if part)
    return _ARG_PARSERS.get(type(default))


def _query(args: Arguments) -> None:
    """Run a SQL query on the models and metric views, or describe them if no query is given."""
    warehouse = _warehouse_from_args(args)
    result = (
        questions.run_query(warehouse, args.sql)
        if args.sql
        else questions.describe_views(warehouse)
    )
    _write_result(result, args)


def _list(args: Arguments) -> None:
    """List the reports and streaming jobs."""
    for command, jobs in {"report": REPORTS, "stream": STREAMS}.items():
        for name, job in jobs.items():
            print(f"{command} {name}: {summary(job)}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Retention analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[Arguments], bool | None],
        needs_target: bool = True,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--source", required=True, help="folder of the raw tables"
        )
        subparser.add_argument(
            "--target", required=needs_target, help="folder of the stored tables"
        )
        subparser.add_argument(
            "--output", help="new folder for the result; default: scratch space"
        )
        subparser.add_argument(
            "--preview", type=int, metavar="ROWS", help="also show so many rows"
        )
        _add_params_options(subparser)
        if handler not in (_stream, _quarantine, _upsert_next):
            _add_warehouse_options(subparser)
        return subparser

    subparser = add_command("build", _build)
    subparser.add_argument(
        "--select", nargs="+", choices=MODELS, default=MODELS, metavar="MODEL"
    )
    subparser.add_argument(
        "--resume", action="store_true", help="keep marts that are complete"
    )
    subparser.add_argument(
        "--gate",
        type=build.QualityGate,
        choices=build.QualityGate,
        help="check while building",
    )

    add_command("quarantine", _quarantine)

    subparser = add_command("check", _check)
    subparser.add_argument(
        "--select",
        nargs="+",
        choices=CHECKED_TABLES,
        default=CHECKED_TABLES,
        metavar="TABLE",
    )
    subparser.add_argument(
        "--rows", action="store_true", help="list failing rows, not counts"
    )

    add_command("catalog", _catalog)

    subparser = add_command("dashboard", _dashboard)
    subparser.add_argument("--max-tenure", type=int, default=12)
    _add_segment_options(subparser)

    for subparser in (
        add_command("upsert", _upsert),
        add_command("advance", _upsert_next),
    ):
        subparser.add_argument(
            "--delivery", required=True, help="folder of the _delta tables"
        )
        subparser.add_argument(
            "--next-snapshot-date", type=date.fromisoformat, required=True
        )

    subparser = add_command("stream", _stream)
    subparser.add_argument("name", choices=STREAMS)
    subparser.add_argument("--files-per-batch", type=int)
    subparser.add_argument(
        "--poll-interval", help="such as '10 minutes', to run until stopped"
    )

    subparser = add_command("report", _report, needs_target=False)
    subparser.add_argument(
        "name", choices=REPORTS, metavar="NAME", help="see the list command"
    )
    subparser.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("OPTION", "VALUE"),
        help="an option of the report, such as max_tenure 24",
    )
    _add_segment_options(subparser)

    add_command("ask", _query, needs_target=False).add_argument("sql", nargs="?")
    subparser = subparsers.add_parser("superseded", help=_list_superseded.__doc__)
    subparser.add_argument(
        "--target", required=True, help="folder of the stored tables"
    )
    subparser.set_defaults(run=_list_superseded)
    subparsers.add_parser("list", help=_list.__doc__).set_defaults(run=_list)
    return parser


def _add_params_options(parser: argparse.ArgumentParser) -> None:
    for field in fields(Params):
        parser.add_argument(
            "--" + field.name.replace("_", "-"),
            type=_ARG_PARSERS[type(field.default)],
            default=field.default,
            help="default: %(default)s",
        )


def _add_warehouse_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--database", help="catalog database in which to register the marts"
    )
    parser.add_argument(
        "--applied",
        nargs="+",
        default=[],
        help="folders of the deliveries merged so far, in order",
    )
    parser.add_argument(
        "--fact-by-month",
        action="store_true",
        help="write the fact in one folder per month",
    )
    parser.add_argument(
        "--bucketed", action="store_true", help="lay the marts out for upserts"
    )


def _add_segment_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--country", default=ALL)
    parser.add_argument("--group", default=ALL, help="acquisition group")


def _params_from_args(args: Arguments) -> Params:
    return Params(**{field.name: getattr(args, field.name) for field in fields(Params)})


def _warehouse_from_args(args: Arguments) -> Warehouse:
    spark = get_session()
    extract = Extract.read(spark, args.source)
    for delivery_path in args.applied:
        extract = extract.with_delivery(Extract.read_delivery(spark, delivery_path))
    partition_columns = (
        {"fct_customer_month": ["calendar_month"]} if args.fact_by_month else None
    )
    destination = args.target, args.database
    return Warehouse(
        spark,
        extract,
        _params_from_args(args),
        *destination,
        partition_columns,
        args.bucketed,
    )


def _write_result(result: DataFrame, args: Arguments) -> None:
    """Write the full result as Parquet and print its row count and output path."""
    spark = result.sparkSession
    output_path = args.output or scratch_folder(spark, "result")
    result.write.parquet(output_path)
    written = spark.read.schema(result.schema).parquet(output_path)
    if args.preview:
        written.orderBy("_metadata.file_name", "_metadata.row_index").show(
            args.preview, False
        )
    print(f"{written.count()} rows in {output_path}")
