"""Data quality queries over a directory of input tables."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from kerbtime import defaults
from kerbtime.plans.quality import audit, matches, pings, polling
from kerbtime.plans.staging.timetable import due_trips
from kerbtime.plans.views import Views
from kerbtime.sources.warehouse import Warehouse


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    check_times: Sequence[datetime] = defaults.FRESHNESS_CHECK_TIMES,
) -> DataFrame:
    """Check the freshness of the raw log, ignoring sentinel records."""
    return pings.source_freshness(Views(spark, data_dir).pings(), check_times)


def shared_trip_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips reported with multiple vehicles or routes on the same day."""
    return pings.shared_trip_conflicts(Views(spark, data_dir).pings())


def missed_trips(
    spark: SparkSession,
    data_dir: str,
    date_range: tuple[date, date] = defaults.SERVICE_DATES,
) -> DataFrame:
    """Count scheduled trips with no pings."""
    views = Views(spark, data_dir)
    scheduled_trips = due_trips(views.trips(), views.service_calendar(), *date_range)
    return pings.missed_trips(views.pings(), scheduled_trips)


def poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polling outages for each city."""
    return polling.poll_outages(Views(spark, data_dir).landed_files())


def stale_reports_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise report staleness per vehicle to detect lagging or frozen trackers."""
    return polling.stale_reports_by_vehicle(Views(spark, data_dir).landed_files())


def timetable_audit(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Count violations per feed and rule, and write the invalid rows to `timetable_faults`."""
    views = Views(spark, data_dir)
    invalid_rows = audit.find_rule_violations(
        views.stops(), views.stop_times(), views.trips()
    )
    stored_rows = Warehouse.at(spark, warehouse).store_report(
        "timetable_faults", invalid_rows
    )
    return audit.summarise_audit(views.stop_times(), stored_rows, views.feeds)


def match_quality_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report match quality per route to show how reliable its delay metrics are."""
    return matches.match_quality_by_route(Views(spark, data_dir).mart())
