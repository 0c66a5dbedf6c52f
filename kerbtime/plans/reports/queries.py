"""Delay report queries over a directory of input tables."""

from collections.abc import Collection, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kerbtime import defaults
from kerbtime.plans.reports import dashboard, estimates, routes, service
from kerbtime.plans.staging.timetable import select_preferred_stop_records
from kerbtime.plans.views import Views
from kerbtime.sources.dataset import FEEDER_FEED
from kerbtime.sources.warehouse import Warehouse


def average_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean delay over the whole mart."""
    return dashboard.average_delay(Views(spark, data_dir).mart())


def delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean delay by hour of day."""
    return dashboard.delay_by_hour(Views(spark, data_dir).mart())


def delay_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean delay per route."""
    return dashboard.delay_by_route(Views(spark, data_dir).mart())


def worst_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten routes with the longest mean delay."""
    return dashboard.worst_routes(Views(spark, data_dir).mart())


def delay_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay heatmap weight for each stop location."""
    return dashboard.delay_heatmap(Views(spark, data_dir).mart())


def filtered_dashboard(
    spark: SparkSession,
    data_dir: str,
    dates: tuple[date | None, date | None] = defaults.DASHBOARD_DATES,
    selections: Mapping[str, Collection[str] | None] = defaults.DASHBOARD_SELECTIONS,
) -> DataFrame:
    """Build all four dashboard reports from the stored mart for each named route selection."""
    mart_table = Warehouse.scratch(spark).mart
    mart_table.overwrite(Views(spark, data_dir).mart())
    reports = (
        dashboard.dashboard(
            dashboard.filter_mart(mart_table.read(), *dates, route_ids)
        ).select(lit(name).alias("selection"), "*")
        for name, route_ids in selections.items()
    )
    return reduce(DataFrame.unionByName, reports)


def delay_cube(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Cube delay totals by route, date and hour, and store them as the `delay_cube` report."""
    cube = dashboard.delay_cube(Views(spark, data_dir).mart())
    return Warehouse.at(spark, warehouse).store_report("delay_cube", cube)


def route_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day-over-day delay trend per route."""
    return dashboard.route_delay_trend(Views(spark, data_dir).mart())


def on_time_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of on-time arrivals per route and day."""
    return routes.on_time_performance(Views(spark, data_dir).arrivals())


def worst_stops_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three stops with the highest mean delay on each route."""
    views = Views(spark, data_dir)
    return routes.worst_stops_per_route(
        views.arrivals(), select_preferred_stop_records(views.stops())
    )


def abnormal_route_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a route's delay was far above its median."""
    return routes.abnormal_route_days(Views(spark, data_dir).arrivals())


def retiming_proposal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a revised timetable based on median observed arrival times."""
    return service.retiming_proposal(Views(spark, data_dir).arrivals())


def segment_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned and actual running times for each stop-to-stop segment."""
    return service.segment_run_times(Views(spark, data_dir).arrivals())


def headway_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure bunching, gaps and waiting time on frequent services."""
    return service.headway_regularity(Views(spark, data_dir).arrivals())


def feeder_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the success rate of transfers from feeder buses to main buses."""
    views = Views(spark, data_dir)
    feeder_trips = views.stop_times().filter(col("feed") == FEEDER_FEED)
    return service.feeder_connections(views.arrivals(), feeder_trips)


def delay_carry_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track delay propagation across consecutive trips of the same vehicle."""
    return service.delay_carry_over(Views(spark, data_dir).arrivals())


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 delay, per route and overall."""
    return estimates.approx_delay_quantiles(Views(spark, data_dir).mart())


def sampled_route_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random sample of twenty runs per route, with the estimated mean delay."""
    return estimates.sampled_route_delay(Views(spark, data_dir).arrivals())
