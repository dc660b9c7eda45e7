"""Command line: ``python -m spokehouse WAREHOUSE COMMAND``. The exit code is 1 if any step failed."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from spokehouse import schemas
from spokehouse.analytics import catalog
from spokehouse.analytics.risk import CrossFittedModel
from spokehouse.functions.times import to_utc, utc_now
from spokehouse.governance import read_as, register_views
from spokehouse.operators.days import load_days
from spokehouse.plans import maintenance
from spokehouse.plans.audit import Step, any_failed
from spokehouse.plans.chain import run_pipeline, run_from_landing
from spokehouse.plans.curate import curate_loads, curate_validated, rebuild_calendar
from spokehouse.plans.ingest import ingest
from spokehouse.plans.repair import StarRepair
from spokehouse.plans.snapshots import backfill_snapshots, refresh_snapshots
from spokehouse.plans.validate import validate_all
from spokehouse.session import build_session
from spokehouse.sources.extract import Extract
from spokehouse.streaming.jobs import (
    TRIGGER_INTERVAL,
    AVAILABLE_NOW,
    start_outage_tracking,
    start_pipeline,
)
from spokehouse.warehouse import Warehouse

Command = Callable[[Warehouse, argparse.Namespace], Sequence[Step]]


def _run(warehouse: Warehouse, args: argparse.Namespace) -> list[Step]:
    """Run the full pipeline once, starting from the landing zone if one is given."""
    if args.landing:
        return run_from_landing(warehouse, args.landing, args.run_time, args.date)
    return run_pipeline(warehouse, args.run_time, args.date)


def _stream(warehouse: Warehouse, args: argparse.Namespace) -> list[Step]:
    """Monitor the landing zone and run the full pipeline on new files."""
    start_pipeline(warehouse, args.landing, args.cadence, args.date).awaitTermination()
    return []


def _track_outages(warehouse: Warehouse, args: argparse.Namespace) -> list[Step]:
    """Stream dock readings from a directory and keep station outages up to date."""
    start_outage_tracking(warehouse, args.readings, args.cadence).awaitTermination()
    return []


def _ingest(warehouse: Warehouse, args: argparse.Namespace) -> list[Step]:
    """Load new files from the landing zone into the raw layer."""
    return ingest(warehouse, args.landing)


def _validate(warehouse: Warehouse, args: argparse.Namespace) -> list[Step]:
    """Consume and validate the pending raw rows."""
    return validate_all(warehouse, args.run_time)


def _curate(warehouse: Warehouse, args: argparse.Namespace) -> list[Step]:
    """Merge the validated rows into the star schema, or replay all raw history one load at a time."""
    if args.by_load:
        return curate_loads(
            warehouse, {domain: table.read() for domain, table in warehouse.raw.items()}
        )
    return curate_validated(
        warehouse, args.run_time, strict_references=args.strict_references
    )


def _take_snapshots(warehouse: Warehouse, args: argparse.Namespace) -> list[Step]:
    """Refresh the five snapshots for one date, or backfill them for every past load date."""
    if args.backfill:
        load_dates = load_days(table.read() for table in warehouse.raw.values())
        return backfill_snapshots(warehouse, load_dates, args.run_time)
    return refresh_snapshots(
        warehouse, args.date or to_utc(args.run_time).date(), args.run_time
    )


def _rebuild_calendar(warehouse: Warehouse, args: argparse.Namespace) -> list[Step]:
    """Rebuild the calendar dimension."""
    holidays_df = (
        warehouse.spark.read.schema(schemas.HOLIDAYS).parquet(args.holidays)
        if args.holidays
        else None
    )
    return [rebuild_calendar(warehouse, holidays_df)]


def _repair_keys(warehouse: Warehouse, _: argparse.Namespace) -> list[Step]:
    """Backfill the fact table's surrogate keys for late-arriving riders, bikes and stations."""
    return [maintenance.repair_late_keys(warehouse)]


def _repair_star(warehouse: Warehouse, args: argparse.Namespace) -> list[Step]:
    """Repair a legacy star schema and quarantine the rows that cannot be repaired."""
    return StarRepair(
        warehouse, Extract(warehouse.spark, args.legacy).legacy_star()
    ).run()


def _score(warehouse: Warehouse, _: argparse.Namespace) -> list[Step]:
    """Tag facts with the anomaly rules they match and refresh their risk scores with out-of-fold predictions."""
    model = CrossFittedModel.train(warehouse.facts.read())
    return [
        maintenance.tag_anomalies(warehouse),
        maintenance.score_rentals(warehouse, model),
    ]


def _compact(warehouse: Warehouse, args: argparse.Namespace) -> list[Step]:
    """Compact the tables and list the superseded directories."""
    steps = maintenance.compact(warehouse, args.min_commits)
    for table in warehouse.tables.values():
        for folder in table.superseded_folders():
            print("superseded", folder)
    return steps


def _show(warehouse: Warehouse, args: argparse.Namespace) -> list[Step]:
    """Print or export a table with a role's access policies applied."""
    return _print_or_export(read_as(warehouse, args.table, args.role), args)


def _report(warehouse: Warehouse, args: argparse.Namespace) -> list[Step]:
    """Print or export a dashboard report with a role's access policies applied."""
    return _print_or_export(
        catalog.report(warehouse, args.name, args.role, args.date), args
    )


def _sql(warehouse: Warehouse, args: argparse.Namespace) -> list[Step]:
    """Print or export the result of a SQL query with a role's access policies applied."""
    register_views(warehouse, args.role)
    return _print_or_export(warehouse.spark.sql(args.query), args)


def _print_or_export(df: DataFrame, args: argparse.Namespace) -> list[Step]:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)
    return []


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spokehouse", description="Run the jobs of a bike-rental warehouse."
    )
    parser.add_argument("warehouse", help="folder that holds the warehouse's tables")
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=utc_now(),
        help="default: now; UTC",
    )
    parser.add_argument(
        "--adopt",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "PATH"),
        help="read Parquet data in place as the first rows of a table such as raw/rentals",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, action: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    run = add_command("run", _run)
    snapshots = add_command("snapshots", _take_snapshots)
    stream = add_command("stream", _stream)
    outages = add_command("outages", _track_outages)
    run.add_argument(
        "--landing", help="folder of CSV files, or a .parquet archive of their lines"
    )
    snapshots.add_argument("--backfill", action="store_true")
    for subparser in (run, stream, snapshots):
        subparser.add_argument(
            "--date",
            type=date.fromisoformat,
            help="snapshot date; default: that of the run",
        )

    stream.add_argument("landing")
    outages.add_argument("readings")
    for subparser in (stream, outages):
        subparser.add_argument("--cadence", default=TRIGGER_INTERVAL)
        subparser.add_argument(
            "--until-caught-up",
            dest="cadence",
            action="store_const",
            const=AVAILABLE_NOW,
        )

    add_command("ingest", _ingest).add_argument("landing")
    add_command("validate", _validate)
    curate = add_command("curate", _curate).add_mutually_exclusive_group()
    curate.add_argument("--by-load", action="store_true")
    curate.add_argument(
        "--strict-references",
        action="store_true",
        help="leave out rentals with unknown ids",
    )
    add_command("calendar", _rebuild_calendar).add_argument(
        "--holidays", help="Parquet table with a holiday_date column"
    )
    add_command("repair-keys", _repair_keys)
    add_command("repair-star", _repair_star).add_argument(
        "legacy", help="folder with the four legacy_*.parquet tables"
    )
    add_command("score", _score)
    add_command("compact", _compact).add_argument("--min-commits", type=int, default=2)

    show = add_command("show", _show)
    report = add_command("report", _report)
    sql = add_command("sql", _sql)
    show.add_argument("table", help="for example curated/dim_user")
    report.add_argument(
        "name", choices=catalog.names(), metavar="NAME", help="one of %(choices)s"
    )
    report.add_argument(
        "--date",
        type=date.fromisoformat,
        help="for a report on one day; default: today",
    )
    sql.add_argument(
        "query", help="for example: SELECT count(*) FROM curated_fact_rental"
    )
    for subparser in (show, report, sql):
        subparser.add_argument("--role", required=True)
        subparser.add_argument("--rows", type=int, default=20, help="rows to print")
        subparser.add_argument(
            "--output", help="write all rows to this new Parquet folder instead"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = build_parser().parse_args(argv)
    steps = args.action(
        Warehouse(spark or build_session(), args.warehouse, dict(args.adopt)), args
    )
    for step in steps:
        print(step)
    return int(any_failed(steps))
