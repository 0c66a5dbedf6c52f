"""The directory of published routes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from kerbtime.functions.clock import schedule_seconds
from kerbtime.operators.dedupe import deduplicate
from kerbtime.operators.joins import join_salted
from kerbtime.plans.timetables.members import PUBLISHER

_DESCRIPTION_COLUMNS = ("route_short_name", "route_long_name", "route_type")


def route_directory(
    routes: DataFrame, agency: DataFrame, trips: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Summarise each publisher's routes: names, trip and stop counts, and first and last arrival.

    The inputs are the GTFS files of the same names. Records are joined only within a publisher.
    """
    route_key = [*PUBLISHER, "route_id"]
    route_trips = trips.select(*route_key, "trip_id").dropna().distinct()
    arrival = schedule_seconds("arrival_time")
    service_stats = (
        join_salted(stop_times, route_trips, [*PUBLISHER, "trip_id"])
        .groupBy(*route_key)
        .agg(
            count_distinct("stop_id").alias("stops"),
            F.min(arrival).alias("first_arrival_s"),
            F.max(arrival).alias("last_arrival_s"),
        )
    )
    agency_names = agency.groupBy(*PUBLISHER).agg(
        F.min("agency_name").alias("agency_name")
    )
    return (
        deduplicate(routes.dropna(subset="route_id"), route_key, _DESCRIPTION_COLUMNS)
        .select(*route_key, *_DESCRIPTION_COLUMNS)
        .join(agency_names, list(PUBLISHER), "left")
        .join(
            route_trips.groupBy(*route_key).agg(count("*").alias("trips")),
            route_key,
            "left",
        )
        .join(service_stats, route_key, "left")
        .fillna({"trips": 0, "stops": 0})
    )
