"""The command line: ``python -m beanmart --help``."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from beanmart import reports
from beanmart.functions import cells
from beanmart.jobs.build import STEPS, build_model
from beanmart.jobs.extract import extract
from beanmart.jobs.load import load_staging, stage_files
from beanmart.jobs.run import TooFewMarkets, run_warehouse
from beanmart.jobs.update import correct_crosswalk, load_years
from beanmart.operators.keys import KeyViolation
from beanmart.revisions.refresh import apply_revisions
from beanmart.session import build_session
from beanmart.sources.delivery import FORMATS, Delivery
from beanmart.sources.raw import SourceFolder, Sources
from beanmart.streaming.streams import STREAMS, start_stream
from beanmart.warehouse.catalog import register_views
from beanmart.warehouse.expiry import RETENTION, expired_folders
from beanmart.warehouse.store import ConcurrentChange, TableNotBuilt, Warehouse
from beanmart.warehouse.transfer import (
    BrokenExport,
    export_warehouse,
    restore_warehouse,
)

log = logging.getLogger("beanmart")

# Failures that the message alone explains, so that a stack trace would only be in the way.
EXPECTED_ERRORS = (
    AnalysisException,
    BrokenExport,
    ConcurrentChange,
    FileExistsError,
    FileNotFoundError,
    KeyViolation,
    TableNotBuilt,
    TooFewMarkets,
    ValueError,
)


def _run(spark: SparkSession, args: Namespace) -> None:
    """extract, load staging and build the model, replacing every table"""
    run_warehouse(
        _sources_from_args(spark, args),
        Warehouse(spark, args.warehouse),
        args.run_id,
        args.min_markets,
    )


def _extract(spark: SparkSession, args: Namespace) -> None:
    """clean the raw sources into the processed layer, and report the codes that reach no country"""
    extract(_sources_from_args(spark, args), Warehouse(spark, args.warehouse))


def _load(spark: SparkSession, args: Namespace) -> None:
    """replace the staging tables, cleaning the raw sources only if a cleaned dataset is absent"""
    load_staging(_sources_from_args(spark, args), Warehouse(spark, args.warehouse))


def _stage(spark: SparkSession, args: Namespace) -> None:
    """replace single staging tables straight from files, such as a corrected crosswalk"""
    stage_files(_delivery_from_args(spark, args), Warehouse(spark, args.warehouse))


def _build(spark: SparkSession, args: Namespace) -> None:
    """build the core and analytics layers from the stored staging tables"""
    build_model(
        Warehouse(spark, args.warehouse),
        steps=[step for step in STEPS if step >= args.from_step],
    )


def _audit(spark: SparkSession, args: Namespace) -> None:
    """check the headers and line shapes of delivered files without loading them"""
    _write_or_show(
        _delivery_from_args(spark, args)
        .audit()
        .orderBy("header_ok", "file_kind", "file_name"),
        args,
    )


def _revise(spark: SparkSession, args: Namespace) -> None:
    """work a batch of revisions into a built warehouse"""
    apply_revisions(
        spark.read.parquet(args.revisions), Warehouse(spark, args.warehouse)
    )


def _years(spark: SparkSession, args: Namespace) -> None:
    """load the coffee and population figures of further years into a built warehouse"""
    sources = _sources_from_args(spark, args)
    load_years(sources.coffee, sources.population, Warehouse(spark, args.warehouse))


def _correct(spark: SparkSession, args: Namespace) -> None:
    """take confirmed crosswalk corrections, a CSV file with usda_code and iso3, into a built warehouse"""
    listed = spark.read.csv(args.corrections, header=True)
    corrections = listed.withColumns(
        {name: cells.code(name) for name in ("usda_code", "iso3")}
    )
    correct_crosswalk(corrections, Warehouse(spark, args.warehouse))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """keep a live table current from the Parquet files that arrive in a folder"""
    start_stream(
        args.name, args.inbox, Warehouse(spark, args.warehouse), interval=args.interval
    ).awaitTermination()


def _report(spark: SparkSession, args: Namespace) -> None:
    """run one query on a warehouse or on a folder of raw Parquet tables"""
    query = reports.REPORTS[args.name]
    result = query(
        spark, args.folder, **reports.parse_query_options(query, dict(args.options))
    )
    _write_or_show(reports.sort_for_display(args.name, result), args)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """run Spark SQL on the warehouse, whose tables are named like analytics.market_score"""
    register_views(Warehouse(spark, args.warehouse).snapshot())
    _write_or_show(spark.sql(args.statement), args)


def _status(spark: SparkSession, args: Namespace) -> None:
    """list the published tables"""
    for _, version in sorted(
        Warehouse(spark, args.warehouse).snapshot().versions.items()
    ):
        print(version)


def _expired(spark: SparkSession, args: Namespace) -> None:
    """list the folders of table versions that were replaced long enough ago to be removed, one to a line"""
    for folder in expired_folders(
        Warehouse(spark, args.warehouse), timedelta(days=args.retention_days)
    ):
        print(folder)


def _export(spark: SparkSession, args: Namespace) -> None:
    """copy the finished warehouse into one portable folder"""
    export_warehouse(Warehouse(spark, args.warehouse).snapshot(), args.export)


def _restore(spark: SparkSession, args: Namespace) -> None:
    """fill a warehouse from an export"""
    restore_warehouse(args.export, Warehouse(spark, args.warehouse))


def _delivery_from_args(spark: SparkSession, args: Namespace) -> Delivery:
    if args.files:
        return Delivery.in_folder(spark, args.files, args.in_parts)
    return Delivery(spark, dict(args.file), args.in_parts)


def _sources_from_args(spark: SparkSession, args: Namespace) -> Sources:
    return (
        SourceFolder(spark, args.tables)
        if args.tables
        else _delivery_from_args(spark, args)
    )


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.save(args.output, format=args.format, header=True)
    else:
        result.show(args.rows, truncate=False)


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _add_source_args(
    command: argparse.ArgumentParser, with_tables: bool = True
) -> None:
    choice = command.add_mutually_exclusive_group(required=True)
    if with_tables:
        choice.add_argument(
            "--tables",
            metavar="FOLDER",
            help="a folder with the raw sources as Parquet tables",
        )
    choice.add_argument(
        "--files",
        metavar="FOLDER",
        help=f"a folder of text files in {', '.join(FORMATS)}",
    )
    choice.add_argument(
        "--file",
        metavar="KIND=PATH",
        type=_assignment,
        action="append",
        help="the files of one kind",
    )
    command.add_argument(
        "--in-parts",
        action="store_true",
        help="take a folder of part-00000, ... for one long file",
    )


def _add_output_args(command: argparse.ArgumentParser) -> None:
    command.add_argument("--rows", type=int, default=50, help="how many rows to print")
    command.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the whole result to this new folder instead",
    )
    command.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="beanmart", description="Build and query a coffee-market warehouse."
    )
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    parser.add_argument(
        "--conf", metavar="NAME=VALUE", type=_assignment, action="append", default=[]
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(
        action: Callable[[SparkSession, Namespace], None], *positional: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        for name in positional:
            command.add_argument(name)
        return command

    run = add(_run, "warehouse")
    _add_source_args(run)
    run.add_argument(
        "--run-id",
        help="a stopped run that is started with the same id keeps its finished steps",
    )
    run.add_argument(
        "--min-markets", type=int, default=1, help="fail if fewer markets are scored"
    )
    _add_source_args(add(_extract, "warehouse"))
    _add_source_args(add(_load, "warehouse"))
    _add_source_args(add(_stage, "warehouse"), with_tables=False)
    add(_build, "warehouse").add_argument(
        "--from-step", type=int, choices=STEPS, default=1
    )

    audit = add(_audit)
    _add_source_args(audit, with_tables=False)
    _add_output_args(audit)

    add(_revise, "warehouse", "revisions")
    _add_source_args(add(_years, "warehouse"))
    add(_correct, "warehouse", "corrections")
    stream = add(_stream, "warehouse")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("inbox")
    stream.add_argument(
        "--interval",
        help='such as "5 minutes"; without it, work off what has arrived and end',
    )

    commands.add_parser("reports", help="list the queries that report can run")
    report = add(_report, "folder")
    report.add_argument("name", choices=reports.REPORTS, metavar="name")
    report.add_argument("options", metavar="OPTION=VALUE", type=_assignment, nargs="*")
    _add_output_args(report)
    _add_output_args(add(_sql, "warehouse", "statement"))

    add(_status, "warehouse")
    add(_expired, "warehouse").add_argument(
        "--retention-days", type=float, default=RETENTION.days
    )
    add(_export, "warehouse", "export")
    add(_restore, "warehouse", "export")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, and return its exit status."""
    args = _build_parser().parse_args(arguments)
    if args.command == "reports":
        print("\n".join(map(reports.describe, reports.REPORTS.values())))
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.action(build_session(args.master, dict(args.conf)), args)
    except EXPECTED_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0
