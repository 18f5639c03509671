"""Command-line interface with one subcommand per schedulable job."""

from __future__ import annotations

import csv
import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from crashmart.model.records import CODE_COLUMNS, MESSAGE_SCHEMA, RECORD_SCHEMA
from crashmart.model.tables import DIMENSIONS, FACT, TIME
from crashmart.operators.constraints import ConstraintViolationError
from crashmart.plans import audits
from crashmart.queries import get_all_queries
from crashmart.runtime.scratch import ScratchDir
from crashmart.runtime.session import create_session, default_settings
from crashmart.sources import dbf
from crashmart.sources.deliveries import list_files
from crashmart.sources.jdbc import Database
from crashmart.sources.parquet import publish
from crashmart.streaming import deliveries, feed
from crashmart.streaming.records import start_hotspots, start_warehouse_build
from crashmart.streaming.runner import watch_folder
from crashmart.warehouse import catalog, publishing
from crashmart.warehouse.compaction import TARGET_BYTES, compact, compaction_report
from crashmart.warehouse.diff import compare_stars
from crashmart.warehouse.etl import run_etl
from crashmart.warehouse.export import (
    ExportError,
    export_star,
    reset_database,
    schema_statements,
)
from crashmart.warehouse.file_sync import append_deliveries, sync_deliveries
from crashmart.warehouse.increments import reload_year
from crashmart.warehouse.journal import UnfinishedLoad
from crashmart.warehouse.raw_records import store_records
from crashmart.warehouse.scripts import run_script
from crashmart.warehouse.store import Unit, Warehouse

Command = Callable[[SparkSession, Namespace], None]

_MAX_DISPLAY_ROWS = 100

_PUBLISHERS = {
    "reports": publishing.publish_reports,
    "dashboard": publishing.refresh_dashboard,
    "extract": publishing.publish_extract,
}

# Streaming jobs with a Parquet source: job name -> (input schema, start function).
_ROW_STREAMS = {
    "warehouse": (RECORD_SCHEMA, start_warehouse_build),
    "hotspots": (RECORD_SCHEMA, start_hotspots),
    "daily-counts": (MESSAGE_SCHEMA, feed.start_daily_counts),
    "weekly-watch": (MESSAGE_SCHEMA, feed.start_weekly_watch),
    "fatal-escalations": (MESSAGE_SCHEMA, feed.start_fatal_escalations),
    "corrected-totals": (MESSAGE_SCHEMA, feed.start_corrected_totals),
}


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _database_from_args(args: Namespace) -> Database:
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    return Database(args.url, properties, args.schema, args.connections)


def bootstrap(spark: SparkSession, args: Namespace) -> None:
    """Create or reset the warehouse and its namespace."""
    _show(catalog.bootstrap(Warehouse(spark, args.warehouse), args.namespace))


def register(spark: SparkSession, args: Namespace) -> None:
    """Register the warehouse tables in a Spark catalog namespace."""
    catalog.register(Warehouse(spark, args.warehouse), args.namespace)
    _show(catalog.list_tables(spark, args.namespace))


def load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the warehouse with a full load of DBF files, or resume an interrupted load."""
    for result_df in run_etl(spark, args.inputs, args.warehouse):
        _show(result_df)


def append(spark: SparkSession, args: Namespace) -> None:
    """Append DBF files that have not been loaded yet, preserving existing keys."""
    load_counts = append_deliveries(Warehouse(spark, args.warehouse), args.inputs)
    for table, (reused, added) in load_counts.items():
        print(f"{table.name}: {added} added, {reused} reused")


def sync(spark: SparkSession, args: Namespace) -> None:
    """Sync with a folder: load new files and roll back earlier loads of resent or removed ones."""
    actions_df = sync_deliveries(Warehouse(spark, args.warehouse), args.folder)
    _show(actions_df.groupBy("action").count())


def reload(spark: SparkSession, args: Namespace) -> None:
    """Replace one year's facts for the states in the reissued DBF files."""
    with ScratchDir(spark) as scratch:
        listing = list_files(spark, args.inputs, scratch)
        records_df = scratch.keep(dbf.read_records(listing, CODE_COLUMNS, texts=()))
        states = reload_year(
            Warehouse(spark, args.warehouse), records_df, args.year, dbf.FILE_ORDER
        )
    print(f"replaced {args.year} of states {states}")


def compact_files(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in the whole warehouse or in the given years and dimensions."""
    warehouse = Warehouse(spark, args.warehouse)
    units = [*map(Unit, args.dimension), *(Unit(FACT.name, year) for year in args.year)]
    _show(
        compaction_report(
            warehouse, compact(warehouse, units or None, args.target_bytes)
        )
    )


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL script against the warehouse tables, and print or write each result in full."""
    results = run_script(
        Warehouse(spark, args.warehouse), args.script.read_text(encoding="utf-8")
    )
    for statement_number, result_df in enumerate(results, start=1):
        if result_df.columns and args.output:
            publish(result_df, args.output, f"statement_{statement_number}")
        elif result_df.columns:
            writer = csv.writer(sys.stdout, lineterminator="\n")
            writer.writerow(result_df.columns)
            writer.writerows(result_df.toLocalIterator())


def diff(spark: SparkSession, args: Namespace) -> None:
    """Compare two warehouses at the accident level."""
    before, after = (
        Warehouse(spark, location).star() for location in (args.warehouse, args.other)
    )
    _show(compare_stars(before, after, args.output).filter("retirados + agregados > 0"))


def raw_records(spark: SparkSession, args: Namespace) -> None:
    """Write the complete raw records from DBF files to a data folder."""
    _show(store_records(spark, args.inputs, args.output).groupBy("drop_reason").count())


def audit(spark: SparkSession, args: Namespace) -> None:
    """Validate all warehouse constraints, and fail on any violation."""
    star = Warehouse(spark, args.warehouse).star()
    _show(audits.load_totals(star[FACT]))
    violation_dfs = [
        audits.audit_columns(star).filter("violations > 0"),
        audits.audit_unique(star).filter("repeated_values > 0"),
        audits.audit_foreign_keys(star).filter("orphan_rows > 0"),
        audits.audit_measures({"stored": star[FACT]}, star[TIME]).filter(
            "violations > 0"
        ),
    ]
    violations = [str(row.asDict()) for df in violation_dfs for row in df.collect()]
    if violations:
        raise ConstraintViolationError("\n".join(violations))


def publish_outputs(spark: SparkSession, args: Namespace) -> None:
    """Write the six reports, the dashboard's datasets or the flat extract."""
    _show(_PUBLISHERS[args.what](Warehouse(spark, args.warehouse).star(), args.output))


def export(spark: SparkSession, args: Namespace) -> None:
    """Copy the warehouse into empty tables of a relational database."""
    database = _database_from_args(args)
    if args.replace:
        reset_database(spark, database, args.text_type)
    elif args.create_schema:
        database.execute(spark, schema_statements(args.schema, args.text_type))
    _show(export_star(Warehouse(spark, args.warehouse).star(), database))


def database_reports(spark: SparkSession, args: Namespace) -> None:
    """Write the six reports and the control totals straight from a relational database."""
    _show(
        publishing.publish_reports_and_totals(
            _database_from_args(args).star(spark), args.output
        )
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over the files that land in a folder."""
    if args.job == "files":
        with default_settings(spark, deliveries.get_listing_settings(spark)):
            listing = deliveries.watch_deliveries(spark, args.inbox)
            deliveries.start_file_ingest(
                listing, args.folder, args.every
            ).awaitTermination()
    else:
        schema, start_job = _ROW_STREAMS[args.job]
        start_job(
            watch_folder(spark, args.inbox, schema), args.folder, args.every
        ).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data folder."""
    result_df = get_all_queries()[args.name](spark, args.data_dir)
    _show(publish(result_df, args.output, args.name) if args.output else result_df)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="crashmart", description="A road-accident warehouse on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, needs_warehouse: bool = True
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        if needs_warehouse:
            command.add_argument("warehouse", help="the warehouse's folder")
        return command

    for command in add_command("bootstrap", bootstrap), add_command(
        "register", register
    ):
        command.add_argument("--namespace", default=catalog.DEFAULT_NAMESPACE)

    load_commands = (
        add_command("load", load),
        add_command("append", append),
        add_command("reload", reload),
    )
    load_commands[-1].add_argument("year", type=int)
    for command in load_commands:
        command.add_argument("inputs", nargs="+", help="DBF files, or folders of them")

    add_command("sync", sync).add_argument("folder", help="the folder of DBF files")
    add_command("audit", audit)

    command = add_command("compact", compact_files)
    command.add_argument("--year", type=int, action="append", default=[])
    command.add_argument(
        "--dimension",
        choices=[table.name for table in DIMENSIONS],
        action="append",
        default=[],
    )
    command.add_argument("--target-bytes", type=int, default=TARGET_BYTES)

    command = add_command("sql", sql)
    command.add_argument("script", type=Path, help="statements that end in semicolons")
    command.add_argument("--output", help="store the results below this folder instead")

    command = add_command("diff", diff)
    command.add_argument("other", help="the later warehouse's folder")
    command.add_argument(
        "output", help="the folder for the differences and their summary"
    )

    command = add_command("records", raw_records, needs_warehouse=False)
    command.add_argument("output", help="the data folder to write")
    command.add_argument("inputs", nargs="+", help="DBF files, or folders of them")

    command = add_command("publish", publish_outputs)
    command.add_argument("what", choices=list(_PUBLISHERS))
    command.add_argument("output", help="the folder that gets a subfolder per dataset")

    jdbc_commands = add_command(
        "database-reports", database_reports, False
    ), add_command("export", export)
    for command in jdbc_commands:
        command.add_argument("url", help="the JDBC URL")
        command.add_argument(
            "--properties", type=Path, help="a JSON file with user, password etc."
        )
        command.add_argument("--schema", default=Database.schema)
        command.add_argument("--connections", type=int, default=Database.connections)
    reports_command, command = jdbc_commands
    reports_command.add_argument(
        "output", help="the folder that gets a subfolder per report"
    )
    command.add_argument(
        "--replace", action="store_true", help="first drop and create the tables"
    )
    command.add_argument(
        "--create-schema",
        action="store_true",
        help="first create tables, constraints and indexes",
    )
    command.add_argument(
        "--text-type", default="VARCHAR", help="their type for limited text"
    )

    command = add_command("stream", stream, needs_warehouse=False)
    command.add_argument("job", choices=["files", *_ROW_STREAMS])
    command.add_argument(
        "inbox", help="where DBF files (for 'files') or Parquet files land"
    )
    command.add_argument("folder", help="the job's own folder, or the warehouse's")
    command.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    command = add_command("query", query, needs_warehouse=False)
    command.add_argument(
        "name", choices=sorted(get_all_queries()), metavar="name", help="%(choices)s"
    )
    command.add_argument("data_dir", help="a folder of Parquet tables")
    command.add_argument(
        "--output", help="also store the whole result below this folder"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    args = _build_parser().parse_args(argv)
    spark = create_session(dict(setting.split("=", 1) for setting in args.conf))
    try:
        args.run(spark, args)
    except (
        FileNotFoundError,
        ConstraintViolationError,
        UnfinishedLoad,
        ExportError,
    ) as exc:
        print(f"crashmart: {exc}", file=sys.stderr)
        return 1
    return 0
