"""Command-line interface for scheduled jobs, streaming jobs and named queries."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from kerbtime.catalog import get_named_queries
from kerbtime.functions.clock import LOCAL_ZONE
from kerbtime.jobs import compaction, polling, position_load, refresh, timetable_load
from kerbtime.plans.reports import dashboard as reports
from kerbtime.plans.staging.timetable import trip_visits
from kerbtime.scratch import delete_scratch_folder
from kerbtime.session import build_session
from kerbtime.sources import folders, schemas
from kerbtime.sources.landing import in_load_window
from kerbtime.sources.warehouse import Warehouse
from kerbtime.streaming import alerts, forecasts, ingest, monitors, vehicles
from kerbtime.streaming.sinks import await_all

LOG_STREAMS = {
    "unique_pings": ingest.dedupe_pings,
    "mart": ingest.refresh_mart,
    "latest_positions": vehicles.track_latest_positions,
    "route_activity": monitors.watch_route_activity,
    "vehicle_sessions": vehicles.SESSIONS.start,
    "standstills": vehicles.STANDSTILLS.start,
}
TIMETABLE_STREAMS = {
    "late_alerts": alerts.raise_late_alerts,
    "arrival_forecasts": forecasts.publish_forecasts,
}


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _field(text: str) -> schemas.Fields:
    path, data_type = text.split("=")
    return schemas.nested_field(path.split("."), data_type)


OPTIONS = {
    "name": {
        "choices": get_named_queries(),
        "metavar": "NAME",
        "help": "see the command 'list'",
    },
    "table": {
        "choices": [*LOG_STREAMS, *TIMETABLE_STREAMS],
        "help": "the live table to keep",
    },
    "fields": {
        "nargs": "+",
        "type": _field,
        "help": "such as position.odometer=double",
    },
    "--data": {"required": True, "help": "folder of input tables"},
    "--snapshots": {"required": True, "help": "folder of saved feed responses"},
    "--archives": {"required": True, "help": "folder of downloaded timetable ZIPs"},
    "--landing": {"required": True, "help": "folder of landed polls"},
    "--warehouse": {"required": True, "help": "root folder of the stored tables"},
    "--store-in": {"help": "warehouse for the table of a query that stores one"},
    "--zone": {"default": LOCAL_ZONE, "help": "the network's time zone (%(default)s)"},
    "--run-time": {
        "required": True,
        "type": _instant,
        "help": "ISO time, UTC unless stated",
    },
    "--as-of": {
        "type": _instant,
        "help": "ISO time, UTC unless stated; now by default",
    },
    "--touched-only": {
        "action": "store_true",
        "help": "rescore only dates that got new pings",
    },
    "--interval": {"help": "keep running, such as '30 seconds'; else drain and stop"},
    "--start": {"type": date.fromisoformat, "help": "first date"},
    "--end": {"type": date.fromisoformat, "help": "last date"},
    "--route": {"action": "append", "help": "a route id; may be repeated"},
    "--out": {
        "help": "new folder for the result as Parquet; else its first rows are shown"
    },
}


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.zone)


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(50, truncate=False)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of input tables."""
    query_kwargs = {"warehouse": args.store_in} if args.store_in else {}
    _write_or_show(
        get_named_queries()[args.name](spark, args.data, **query_kwargs), args
    )


def land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Decode new feed snapshots and write one landing file per poll."""
    polling.land_new_polls(
        folders.read_snapshot_folder(spark, args.snapshots), args.landing
    )


def timetables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load all files from new timetable archives and rebuild the schedule."""
    archives = folders.read_archive_folder(spark, args.archives)
    timetable_load.sync_timetables(_open_warehouse(spark, args), archives)


def nightly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new timetables and the day's polls, then refresh the mart."""
    refresh.daily_refresh(
        _open_warehouse(spark, args),
        folders.read_landing_folder(spark, args.landing),
        folders.read_archive_folder(spark, args.archives),
        args.run_time,
        rescore_history=not args.touched_only,
    )


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill missed nightly loads up to the run time and rescore the affected dates."""
    warehouse = _open_warehouse(spark, args)
    ledger = position_load.backfill(
        warehouse,
        folders.read_landing_folder(spark, args.landing),
        until=args.run_time,
        after_load=lambda appended: refresh.refresh_touched_dates(warehouse, appended),
    )
    _write_or_show(ledger.orderBy("run_time", ascending=False), args)


def freshness(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check raw log freshness based on the age of the latest ping."""
    _write_or_show(
        position_load.check_log_freshness(_open_warehouse(spark, args), args.as_of),
        args,
    )


def add_fields(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add fields to the ping schema for all future loads."""
    for field in args.fields:
        _open_warehouse(spark, args).with_ping_fields(field)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the poll files in a nightly load window into daily bundles."""
    files = folders.read_landing_folder(spark, args.landing).filter(
        in_load_window(args.run_time)
    )
    compaction.compact_files(_open_warehouse(spark, args), files)


def dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report delay metrics from the stored mart."""
    mart = _open_warehouse(spark, args).mart.read()
    result = reports.dashboard(
        reports.filter_mart(mart, args.start, args.end, args.route)
    )
    _write_or_show(result.orderBy("stop_lat", "stop_lon", "report", "label"), args)


def follow_landing(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream newly landed polls into the raw log."""
    files = folders.read_landing_folder(spark, args.landing, streaming=True)
    await_all(
        ingest.load_landed_files(files, _open_warehouse(spark, args), args.interval)
    )


def follow_polls(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream feed snapshots into the landing folder and then into the raw log."""
    snapshots = folders.read_snapshot_folder(spark, args.snapshots, streaming=True)
    warehouse = _open_warehouse(spark, args)
    await_all(
        ingest.land_and_load_polls(snapshots, warehouse, args.landing, args.interval)
    )


def follow_snapshots(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream feed snapshots into five-minute feed health metrics."""
    snapshots = folders.read_snapshot_folder(spark, args.snapshots, streaming=True)
    await_all(
        monitors.watch_feed_health(
            snapshots, _open_warehouse(spark, args), args.interval
        )
    )


def follow_log(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream the raw log into a live table."""
    warehouse = _open_warehouse(spark, args)
    log = warehouse.log.stream().drop("object_name", "line_no", "load_id")
    if args.table in LOG_STREAMS:
        await_all(LOG_STREAMS[args.table](log, warehouse, args.interval))
    else:
        visits = trip_visits(warehouse.stops.read(), warehouse.stop_times.read())
        timing_points = alerts.timing_points(visits)
        await_all(
            TIMETABLE_STREAMS[args.table](log, warehouse, timing_points, args.interval)
        )


_WAREHOUSE_OPTIONS = ("--warehouse", "--zone")
COMMANDS = {
    query: ("name", "--data", "--store-in", "--out"),
    land: ("--snapshots", "--landing"),
    timetables: ("--archives", *_WAREHOUSE_OPTIONS),
    nightly: (
        "--landing",
        "--archives",
        *_WAREHOUSE_OPTIONS,
        "--run-time",
        "--touched-only",
    ),
    backfill: ("--landing", *_WAREHOUSE_OPTIONS, "--run-time", "--out"),
    freshness: (*_WAREHOUSE_OPTIONS, "--as-of", "--out"),
    add_fields: ("fields", *_WAREHOUSE_OPTIONS),
    compact: ("--landing", *_WAREHOUSE_OPTIONS, "--run-time"),
    dashboard: (*_WAREHOUSE_OPTIONS, "--start", "--end", "--route", "--out"),
    follow_landing: ("--landing", *_WAREHOUSE_OPTIONS, "--interval"),
    follow_polls: ("--snapshots", "--landing", *_WAREHOUSE_OPTIONS, "--interval"),
    follow_snapshots: ("--snapshots", *_WAREHOUSE_OPTIONS, "--interval"),
    follow_log: ("table", *_WAREHOUSE_OPTIONS, "--interval"),
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the CLI arguments, setting `run` to the selected command's handler."""
    parser = argparse.ArgumentParser(prog="kerbtime", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(run=None)
    for handler, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single command in its own Spark application."""
    args = parse_arguments(argv)
    if args.run is None:
        for name, function in get_named_queries().items():
            print(f"{name:27} {inspect.getdoc(function)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    with build_session() as spark:
        try:
            args.run(spark, args)
        finally:
            delete_scratch_folder(spark)
