"""Build the schedule by joining stop times to stop locations, with values exactly as published."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kerbtime.operators.joins import join_salted
from kerbtime.sources.schemas import SCHEDULE_FIELDS

STOP_COLUMNS = ("stop_id", "stop_name", "stop_lat", "stop_lon")
VISIT_COLUMNS = (
    "trip_id",
    "stop_id",
    "stop_sequence",
    "arrival_time",
    "departure_time",
)


def stage_stops(stops: DataFrame) -> DataFrame:
    """Select the required columns from the unioned stops, preserving values and duplicates."""
    return stops.select(*STOP_COLUMNS, "feed")


def stage_stop_times(stop_times: DataFrame) -> DataFrame:
    """Select the required columns from the unioned stop times, preserving values and duplicates."""
    return stop_times.select(*VISIT_COLUMNS, "stop_headsign", "feed")


def last_stop_sequence(stops: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Return each trip's `max_stop_sequence`, considering only stops present in `stops`."""
    return (
        join_salted(
            stop_times, stops.select("stop_id").distinct(), ["stop_id"], "left_semi"
        )
        .filter(col("trip_id").isNotNull())
        .groupBy("trip_id")
        .agg(F.max("stop_sequence").alias("max_stop_sequence"))
    )


def build_schedule(stops: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Join stop times to stops on `stop_id` and add each trip's last stop sequence.

    Visits to unknown stops are dropped, and duplicate stop records produce duplicate visits.
    """
    last_stops = last_stop_sequence(stops, stop_times)
    visits = join_salted(
        stop_times.select(*VISIT_COLUMNS), last_stops, ["trip_id"], "left"
    )
    joined = join_salted(
        visits, stops.select(*STOP_COLUMNS), ["stop_id"], counted_in=stop_times
    )
    return joined.select(*SCHEDULE_FIELDS)


def locate_stop_times(
    stops: DataFrame, stop_times: DataFrame, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Join stop times to their stops' distinct locations, keeping only what scoring needs.

    Duplicate stop records at the same location do not fan out the join. `scope_cols` are extra
    join keys in both inputs that identify a timetable, so several can be processed at once.
    """
    locations = stops.select(*scope_cols, "stop_id", "stop_lat", "stop_lon").distinct()
    return stop_times.select(*scope_cols, *VISIT_COLUMNS).join(
        locations, [*scope_cols, "stop_id"]
    )
