"""The command line: ``python -m feedworks --help``."""

import argparse
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from feedworks.config import control, mapping_catalog
from feedworks.environment import Environment
from feedworks.errors import (
    ConfigNotFoundError,
    SourceError,
    get_error_message,
    get_error_status,
)
from feedworks.operators.hooks import DEFAULT_HOOKS
from feedworks.operators.lineage import Run
from feedworks.operators.validation import amount_rules
from feedworks.plans import ingest, scheduled, standardize
from feedworks.plans.entities import RunOptions
from feedworks.runtime import collect_bounded, create_session_builder
from feedworks.sources.database import DatabaseTable
from feedworks.sources.files import FileStore
from feedworks.warehouse.layout import Warehouse

ReportRows = list[dict]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and print its report as JSON lines. Returns 1 if any part of it failed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    # Tables, marks and the progress of runs must outlive the process, so they need a metastore.
    spark = spark or create_session_builder().enableHiveSupport().getOrCreate()
    prefix = "" if args.catalog else f"{args.env}_"
    try:
        report = args.command(Warehouse(spark, args.root, prefix, args.catalog), args)
    except (ConfigNotFoundError, SourceError) as error:
        report = [
            {"status": get_error_status(error), "error": get_error_message(error)}
        ]
    for line in report:
        print(json.dumps(line, ensure_ascii=False))
    return int(any(line.get("status", "SUCCESS") != "SUCCESS" for line in report))


def _register(warehouse: Warehouse, args: argparse.Namespace) -> ReportRows:
    """Make the records of a Parquet file the environment's control table."""
    records = warehouse.spark.read.parquet(args.records)
    if args.overrides:
        overrides = warehouse.spark.read.parquet(args.overrides)
        records = control.apply_overrides(records, overrides, args.env)
    table = control.control_table(warehouse)
    return [
        {
            "table": table.name,
            "record_count": control.register_control_table(table, records),
        }
    ]


def _check(warehouse: Warehouse, args: argparse.Namespace) -> ReportRows:
    """List the faults in the control table and the mapping files, without loading anything."""
    env = _build_environment(warehouse, args)
    documents = mapping_catalog.read_configured_mappings(env.files, env.control)
    catalog = mapping_catalog.column_catalog(env.control, documents)
    findings = {
        "BAD_CONTROL_ROW": control.audit_control(env.control),
        "BAD_MAPPING": mapping_catalog.check_sections(documents).where("NOT is_valid"),
        "SCHEMA_CONFLICT": mapping_catalog.schema_conflicts(catalog),
    }
    return [
        {"status": status} | line
        for status in findings
        for line in _collect_report_rows(findings[status])
    ]


def _ingest(warehouse: Warehouse, args: argparse.Namespace) -> ReportRows:
    """Append one source, or every active one, to bronze."""
    env = _build_environment(warehouse, args)
    if args.source is None:
        return _collect_report_rows(ingest.ingest_all(env))
    return [_summarize_ingestion(ingest.ingest_source(env, args.source))]


def _standardize(warehouse: Warehouse, args: argparse.Namespace) -> ReportRows:
    """Append the bronze table of one source, or of every one, to silver."""
    env = _build_environment(warehouse, args)
    run = Run(args.run_id) if args.run_id else Run()
    if args.source is None:
        return _collect_report_rows(
            standardize.standardize_all(env, _build_run_options(args), run)
        )
    return _collect_report_rows(
        standardize.standardize_source(env, args.source, _build_run_options(args), run)
    )


def _load(warehouse: Warehouse, args: argparse.Namespace) -> ReportRows:
    """Take one source from its delivery through bronze to silver."""
    env = _build_environment(warehouse, args)
    ingested, summary = standardize.load_source(
        env, args.source, _build_run_options(args)
    )
    return [_summarize_ingestion(ingested), *_collect_report_rows(summary)]


def _schedule(warehouse: Warehouse, args: argparse.Namespace) -> ReportRows:
    """Run every load of a schedule, such as daily."""
    env = _build_environment(warehouse, args)
    return _collect_report_rows(
        scheduled.run_schedule(env, args.schedule_type, _build_run_options(args))
    )


def _rollback(warehouse: Warehouse, args: argparse.Namespace) -> ReportRows:
    """Take one run of one source out of a silver table."""
    return [
        {
            "rows_removed": warehouse.silver(args.entity).roll_back(
                args.source, args.run_id
            )
        }
    ]


def _build_environment(warehouse: Warehouse, args: argparse.Namespace) -> Environment:
    databases = json.loads(args.databases.read_text()) if args.databases else {}
    return Environment(
        warehouse,
        control.control_table(warehouse).read(),
        FileStore(warehouse.spark, args.files_root),
        {
            source_name: DatabaseTable(**table)
            for source_name, table in databases.items()
        },
        require_sections=not args.allow_missing_sections,
    )


def _build_run_options(args: argparse.Namespace) -> RunOptions:
    return RunOptions(
        arrival_column=args.arrival_column,
        zones=dict(args.zone),
        rules={entity_name: amount_rules(amount) for entity_name, amount in args.gate},
        calendar_columns=dict(args.year_month),
        hooks=DEFAULT_HOOKS,
        all_mapping_paths=True,
        strict=args.strict,
    )


def _collect_report_rows(report: DataFrame) -> ReportRows:
    return [row.asDict() for row in collect_bounded(report, "report lines")]


def _summarize_ingestion(result: ingest.Ingested) -> dict:
    table = result.bronze.table.name
    return {"table": table, "record_count": result.record_count, "mark": result.mark}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="feedworks", description="Load vendor feeds on Spark."
    )
    parser.add_argument(
        "--root", required=True, help="shared folder for the tables' files"
    )
    parser.add_argument(
        "--env", default="dev", help="environment, and prefix of its namespaces"
    )
    parser.add_argument(
        "--catalog", help="the environment's own catalog, instead of a prefix"
    )
    parser.add_argument(
        "--files-root", default="", help="folder below which configured paths lie"
    )
    parser.add_argument(
        "--databases", type=Path, help="JSON file of database tables by source"
    )
    parser.add_argument(
        "--allow-missing-sections", action="store_true", help="in mapping files"
    )

    options = argparse.ArgumentParser(add_help=False)
    options.add_argument(
        "--arrival-column", help="bronze column whose greatest value wins a key"
    )
    options.add_argument(
        "--strict", action="store_true", help="fail on values that do not fit"
    )
    for flag, names, purpose in [
        ("--zone", ("SOURCE", "ZONE"), "time zone of a source's wall times"),
        (
            "--gate",
            ("ENTITY", "AMOUNT"),
            "drop invalid amounts and apply the quality threshold",
        ),
        ("--year-month", ("ENTITY", "DATE"), "derive record_year and record_month"),
    ]:
        options.add_argument(
            flag, nargs=2, action="append", default=[], metavar=names, help=purpose
        )

    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(function, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = function.__name__.lstrip("_")
        purpose = function.__doc__
        added = commands.add_parser(
            name, parents=parents, help=purpose, description=purpose
        )
        added.set_defaults(command=function)
        return added

    register = command(_register)
    register.add_argument("records")
    register.add_argument(
        "--overrides", help="Parquet file of path replacements by environment"
    )
    command(_check)
    command(_ingest).add_argument("source", nargs="?")
    to_silver = command(_standardize, options)
    to_silver.add_argument("source", nargs="?")
    to_silver.add_argument(
        "--run-id", help="name the run, or resume the one of that name"
    )
    command(_load, options).add_argument("source")
    command(_schedule, options).add_argument("schedule_type")
    rollback = command(_rollback)
    for name in ("entity", "source", "run_id"):
        rollback.add_argument(name)
    return parser
