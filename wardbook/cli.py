"""The command line."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.plans import archive, dashboard, loads, upkeep, withdrawal
from wardbook.queries.catalog import all_queries
from wardbook.queries.checks import audit_warehouse
from wardbook.schemas import CAPACITY, RATING
from wardbook.scratch import materialize
from wardbook.session import build_session
from wardbook.sources import database
from wardbook.sources.csv import CsvFile
from wardbook.sources.folder import Tables
from wardbook.sources.warehouse import ConstraintError, Warehouse
from wardbook.streaming import loads as stream_loads
from wardbook.streaming import monitors
from wardbook.streaming.landing import read_landing

# The exit status for a rejected file or a broken constraint. A crash gives 1 and a bad argument 2.
EXIT_BAD_DATA = 3
MAX_DISPLAY_ROWS = 200
QUERY_OPTIONS = {
    "week": {"type": dt.date.fromisoformat, "help": "the selected week"},
    "ratings": {"type": int, "nargs": "*", "help": "the quality ratings to keep"},
    "state": {"help": "the state to map"},
    "zip_code": {"help": "the ZIP code to map"},
    "emergency_only": {
        "action": argparse.BooleanOptionalAction,
        "help": "map only emergency services",
    },
    "km": {"type": float, "help": "the distance within which hospitals are neighbors"},
    "cutoff": {
        "type": dt.date.fromisoformat,
        "help": "train on the weeks before this day",
    },
    "output": {"help": "where a query that publishes tables keeps them"},
}


def main(arguments: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(arguments)
    try:
        return args.run(args) or 0
    except (FileNotFoundError, ValueError) as error:
        parser.exit(2, f"wardbook: {error}\n")
    except ConstraintError as error:
        parser.exit(EXIT_BAD_DATA, f"wardbook: {error}\n")


def create(args: argparse.Namespace) -> None:
    """Create the three empty tables."""
    warehouse = _open_warehouse(args)
    warehouse.create(args.replace)
    _show_summary(warehouse.describe())


def load_capacity(args: argparse.Namespace) -> int:
    """Load weekly capacity CSV files, in the order given."""
    switches = {"every_week": args.every_week, "corrections": args.corrections}
    return _show_report(
        loads.load_capacity_files(_open_warehouse(args), *args.files, **switches).report
    )


def load_ratings(args: argparse.Namespace) -> int:
    """Load a quality rating CSV file as the snapshot of a date."""
    return _show_report(
        loads.load_rating_file(_open_warehouse(args), args.date, args.file).report
    )


def land(args: argparse.Namespace) -> int:
    """Check CSV files and keep them as tables, for the feed checks and for backfills."""
    feed = RATING if args.ratings_of else CAPACITY
    sources = [
        CsvFile(path, args.ratings_of and str(args.ratings_of)) for path in args.files
    ]
    health = archive.land_files(build_session(), args.landed, feed, sources)
    return _show_findings(health, ~F.col("parsable"), "file_id")


def backfill(args: argparse.Namespace) -> int:
    """Load every landed file of both feeds, creating the warehouse if need be."""
    warehouse = _open_warehouse(args)
    return _show_report(loads.backfill(warehouse, Tables(warehouse.spark, args.landed)))


def report(args: argparse.Namespace) -> None:
    """Publish the data sets of the weekly dashboard for one week."""
    for section in dashboard.publish_weekly_report(
        build_session(), args.warehouse, args.week, args.output
    ):
        print(dashboard.section_path(args.output, args.week, section))


def audit(args: argparse.Namespace) -> int:
    """Verify every constraint of the stored tables."""
    results = materialize(audit_warehouse(build_session(), args.warehouse))
    return _show_findings(results, F.col("violations") > 0, "table_name", "rule")


def compact(args: argparse.Namespace) -> None:
    """Merge the files of dates that were loaded in pieces, and list the folders no longer in use."""
    warehouse = _open_warehouse(args)
    upkeep.compact(warehouse, args.rows_per_file)
    validated = (
        monitors.compact_validation(warehouse.spark, args.validation)
        if args.validation
        else []
    )
    for folder in upkeep.unused_folders(warehouse) + validated:
        print(folder)


def withdraw(args: argparse.Namespace) -> None:
    """Take files that were loaded by mistake out of the warehouse."""
    warehouse = _open_warehouse(args)
    withdrawal.roll_back_files(
        warehouse, Tables(warehouse.spark, args.inputs), args.file_ids
    )


def import_database(args: argparse.Namespace) -> None:
    """Replace the warehouse's tables with those of a relational database."""
    warehouse = Warehouse(build_session(), args.warehouse, enforce=args.enforce)
    database.import_tables(_build_database(args), warehouse, args.up_to)
    _show_summary(upkeep.control_totals(warehouse).orderBy("table_name", "fact_date"))


def export_database(args: argparse.Namespace) -> None:
    """Copy the warehouse into a relational database, with its keys and constraints."""
    database.export_tables(_open_warehouse(args), _build_database(args), args.replace)


def stream(args: argparse.Namespace) -> None:
    """Keep tables current from the Parquet files that land in a folder."""
    spark = build_session()

    def given(option: str) -> str:
        if getattr(args, option) is None:
            raise ValueError(f"The stream {args.job} needs --{option}.")
        return getattr(args, option)

    start = STREAMS[args.job]
    if args.batch_bytes and inspect.getmodule(start) is stream_loads:
        raise ValueError(
            f"The stream {args.job} needs whole files, so it takes no --batch-bytes."
        )
    inputs = {
        "capacity": lambda: read_landing(
            spark, CAPACITY, given("capacity"), args.batch_bytes
        ),
        "ratings": lambda: read_landing(spark, RATING, given("ratings")),
        "deliveries": lambda: Tables(spark, given("deliveries")),
        "warehouse": lambda: Warehouse(spark, given("warehouse")),
        "stored": lambda: Tables(spark, given("warehouse")),
        "folder": lambda: args.folder,
        "every": lambda: args.every,
    }
    start(
        **{
            name: inputs[name]()
            for name in inspect.signature(start).parameters
            if name in inputs
        }
    ).awaitTermination()


def query(args: argparse.Namespace) -> None:
    """Run a ready-made query on a warehouse or a folder of Parquet tables."""
    run = all_queries()[args.name]
    options = {
        name: getattr(args, name)
        for name in QUERY_OPTIONS
        if getattr(args, name) is not None
    }
    unknown = sorted(options.keys() - inspect.signature(run).parameters.keys())
    if unknown:
        raise ValueError(f"The query {args.name} takes no {_format_flag(unknown[0])}.")
    result = run(build_session(), args.folder, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def queries(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, run in all_queries().items():
        print(f"{name:32}{inspect.getdoc(run).splitlines()[0]}")


STREAMS = {
    "capacity-load": stream_loads.start_capacity_load,
    "rating-load": stream_loads.start_rating_load,
    "hospital-upserts": stream_loads.start_hospital_upserts,
    "weekly-counts": monitors.start_weekly_counts,
    "covid-by-state": monitors.start_covid_by_state,
    "validation": monitors.start_validation,
    "reporting-gaps": monitors.start_gap_tracking,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardbook", description="Hospital capacity and quality data on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, on_warehouse: bool = True) -> Callable:
        own = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        own.set_defaults(run=run)
        if on_warehouse:
            own.add_argument("warehouse", help="the warehouse's folder")
        return own.add_argument

    argument = command(create)
    argument(
        "--replace", action="store_true", help="empty the tables that exist already"
    )

    argument = command(load_capacity)
    argument("files", nargs="+", metavar="csv")
    argument(
        "--every-week",
        action="store_true",
        help="keep every week of a hospital, not just its first row",
    )
    argument(
        "--corrections",
        action="store_true",
        help="overwrite hospital weeks that are stored already",
    )

    argument = command(load_ratings)
    argument(
        "date", type=dt.date.fromisoformat, help="the snapshot's date, as yyyy-mm-dd"
    )
    argument("file", metavar="csv")

    argument = command(land, on_warehouse=False)
    argument(
        "landed", help="the folder of landed tables, which may be the warehouse's own"
    )
    argument("files", nargs="+", metavar="csv")
    argument(
        "--ratings-of",
        type=dt.date.fromisoformat,
        help="the files hold this day's ratings, not capacity",
    )

    argument = command(backfill)
    argument("landed", help="the folder of feed_files, capacity_feed and rating_feed")

    argument = command(report)
    argument(
        "week", type=dt.date.fromisoformat, help="the selected week, as yyyy-mm-dd"
    )
    argument("output", help="the folder of published reports")

    command(audit)

    argument = command(compact)
    argument(
        "--rows-per-file",
        type=int,
        default=upkeep.ROWS_PER_FILE,
        help="the size of file to aim at",
    )
    argument(
        "--validation",
        help="also merge the tables in this folder of a stopped validation stream",
    )

    argument = command(withdraw)
    argument(
        "inputs",
        help="the folder of the landed feeds and of the tables that the warehouse started from",
    )
    argument("file_ids", type=int, nargs="+", metavar="file_id")

    def transfer(run: Callable) -> Callable:
        own = command(run)
        own("url", help="the database's JDBC URL")
        own(
            "--properties",
            type=Path,
            help="a JSON file of JDBC options, such as user and password",
        )
        own(
            "--connections",
            type=int,
            default=database.Database.connections,
            help="how many to open at once",
        )
        return own

    argument = transfer(export_database)
    argument(
        "--replace",
        action="store_true",
        help="drop the database's three tables if they exist",
    )

    argument = transfer(import_database)
    argument(
        "--up-to",
        type=dt.date.fromisoformat,
        help="leave out facts dated after this day",
    )
    argument(
        "--enforce",
        action="store_true",
        help="refuse the import if any row breaks a constraint",
    )

    argument = command(stream, on_warehouse=False)
    argument("job", choices=STREAMS)
    argument("folder", help="the job's own folder, for its checkpoint and live tables")
    argument("--capacity", help="the folder in which capacity rows land")
    argument("--ratings", help="the folder in which rating rows land")
    argument(
        "--deliveries",
        help="the folder of feed_files, which gives the rating files' dates",
    )
    argument("--warehouse", help="the warehouse's folder")
    argument(
        "--every",
        help="keep running and look for new files this often, such as '5 minutes'",
    )
    argument(
        "--batch-bytes",
        type=int,
        help="let a monitor work off a backlog in batches of about this size",
    )

    argument = command(query, on_warehouse=False)
    argument(
        "name", choices=all_queries(), metavar="name", help="see the command 'queries'"
    )
    argument("folder", help="a warehouse, or a folder of <table>.parquet")
    argument(
        "--save",
        help=f"write the whole result to this new folder; otherwise {MAX_DISPLAY_ROWS} rows are shown",
    )
    for name, settings in QUERY_OPTIONS.items():
        argument(_format_flag(name), **settings)

    command(queries, on_warehouse=False)
    return parser


def _format_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse)


def _build_database(args: argparse.Namespace) -> database.Database:
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    return database.Database(args.url, properties, args.connections)


def _show_summary(rows: DataFrame) -> None:
    """Show all of a summary, which has one row per file, date or rule."""
    rows.show(rows.count(), truncate=False)


def _show_report(files: DataFrame) -> int:
    return _show_findings(files, ~F.col("accepted"), "file_id")


def _show_findings(rows: DataFrame, is_bad: Column, *order: str) -> int:
    """Show the rows, the bad ones first, and return the exit status."""
    _show_summary(rows.orderBy(is_bad.desc(), *order))
    return 0 if rows.filter(is_bad).isEmpty() else EXIT_BAD_DATA
