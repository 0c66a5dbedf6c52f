"""Network queries over a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbtime import defaults
from kerbtime.plans.network import journeys, overlap, places
from kerbtime.plans.reports.dashboard import delay_heatmap
from kerbtime.plans.staging.timetable import select_preferred_stop_records, due_trips
from kerbtime.plans.views import Views


def nearest_stop_without_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest stop to each GPS fix with a null trip ID."""
    views = Views(spark, data_dir)
    fixes_without_trip = views.fixes().filter(col("trip_id").isNull())
    return places.nearest_stop(
        fixes_without_trip, select_preferred_stop_records(views.stops())
    )


def stop_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stops from all feeds into interchanges."""
    return places.stop_clusters(Views(spark, data_dir).directory())


def delay_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected high-delay areas in the delay heatmap."""
    return places.delay_hot_spots(delay_heatmap(Views(spark, data_dir).mart()))


def rides_from_trunk(
    spark: SparkSession, data_dir: str, trunk: str = defaults.TRUNK_ROUTE
) -> DataFrame:
    """Compute the minimum number of bus rides from the trunk route to each stop."""
    views = Views(spark, data_dir)
    visits = views.visits()
    origins = journeys.get_route_stops(visits, views.trips(), trunk)
    return journeys.compute_min_rides(
        visits, places.stop_clusters(views.directory()), origins
    )


def earliest_arrivals(
    spark: SparkSession,
    data_dir: str,
    trunk: str = defaults.TRUNK_ROUTE,
    day: date = defaults.JOURNEY_DATE,
    start_s: int = defaults.JOURNEY_START_SECOND,
) -> DataFrame:
    """Compute the earliest arrival at each stop from the trunk route for a given day and start."""
    views = Views(spark, data_dir)
    visits = views.visits()
    scheduled_trips = due_trips(views.trips(), views.service_calendar(), day, day)
    return journeys.earliest_arrivals(
        visits.join(scheduled_trips, "trip_id", "left_semi"),
        places.stop_clusters(views.directory()),
        journeys.get_route_stops(visits, views.trips(), trunk),
        start_s,
    )


def route_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure segment overlap between routes and each route's exclusive coverage."""
    views = Views(spark, data_dir)
    clusters = places.stop_clusters(views.directory())
    return overlap.route_overlap(views.visits(), clusters, views.trips())


def stop_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centrality of each interchange in the scheduled network."""
    views = Views(spark, data_dir)
    return journeys.stop_importance(
        views.visits(), places.stop_clusters(views.directory())
    )
