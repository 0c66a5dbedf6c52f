"""Cleaned timetable data for analysis: deduplicated stops and visits, and trip service dates."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_distinct,
    date_format,
    desc,
    explode,
    first,
    greatest,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    weekday,
    when,
)

from kerbtime.functions.clock import schedule_seconds
from kerbtime.functions.geo import STOP_COORDS, is_valid_position
from kerbtime.operators.dedupe import deduplicate
from kerbtime.operators.joins import join_salted
from kerbtime.sources.dataset import MAIN_FEED
from kerbtime.sources.schemas import WEEKDAYS

NEXT_STOP_COORDS = ("next_stop_lat", "next_stop_lon")


def _clean_stop_records(stops: DataFrame) -> DataFrame:
    return stops.filter(col("stop_id").isNotNull()).select(
        "stop_id",
        "stop_name",
        *(
            when(is_valid_position(STOP_COORDS), col(name)).alias(name)
            for name in STOP_COORDS
        ),
        (col("feed") == MAIN_FEED).alias("in_main"),
    )


def select_preferred_stop_records(stops: DataFrame) -> DataFrame:
    """Keep one record per stop, preferring valid coordinates and then the main feed."""
    order_cols = [col("stop_lat").isNull(), desc("in_main"), *STOP_COORDS, "stop_name"]
    return deduplicate(_clean_stop_records(stops), ["stop_id"], order_cols).drop(
        "in_main"
    )


def stop_directory(stops: DataFrame) -> DataFrame:
    """Return one row per stop, with its source feeds and distinct location count (`places`)."""
    location = when(col("stop_lat").isNotNull(), struct(*STOP_COORDS))
    stop_stats = (
        _clean_stop_records(stops)
        .groupBy("stop_id")
        .agg(
            bool_or("in_main").alias("in_main"),
            bool_or(~col("in_main")).alias("in_feeder"),
            count_distinct(location).alias("places"),
        )
    )
    return select_preferred_stop_records(stops).join(stop_stats, "stop_id")


def trip_visits(stops: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Return one visit per trip and stop sequence, with times in seconds of the service day.

    Rows without a key or a valid arrival time are dropped. A departure that is missing or precedes
    the arrival is set to the arrival time. Visits to stops that are unknown or have no valid
    location are kept with null coordinates.
    """
    arrival = schedule_seconds("arrival_time")
    parsed = stop_times.select(
        "trip_id",
        "stop_sequence",
        "stop_id",
        arrival.alias("arrival_s"),
        greatest(arrival, schedule_seconds("departure_time")).alias("departure_s"),
    ).dropna()
    joined = join_salted(
        parsed,
        select_preferred_stop_records(stops),
        ["stop_id"],
        "left",
        counted_in=stop_times,
    )
    trip_window = Window.partitionBy("trip_id").orderBy("stop_sequence")
    return (
        deduplicate(
            joined,
            ["trip_id", "stop_sequence"],
            ["arrival_s", "departure_s", "stop_id"],
        )
        .withColumns(
            {
                "visit_no": row_number().over(trip_window),
                "is_last": lead("stop_sequence").over(trip_window).isNull(),
            }
        )
        .select(
            "trip_id",
            "stop_sequence",
            "visit_no",
            "is_last",
            "stop_id",
            "arrival_s",
            "departure_s",
            *STOP_COORDS,
        )
    )


def has_coordinates() -> Column:
    """Check whether a stop or visit has coordinates."""
    return col("stop_lat").isNotNull()


def is_intermediate() -> Column:
    """Check whether a visit is neither the first nor the last of its trip."""
    return (col("visit_no") > 1) & ~col("is_last")


def with_trip_start(visits: DataFrame) -> DataFrame:
    """Add `trip_start_s`, the planned arrival time of the trip's first visit."""
    trip_window = Window.partitionBy("trip_id").orderBy("stop_sequence")
    return visits.withColumn("trip_start_s", first("arrival_s").over(trip_window))


def build_trip_segments(visits: DataFrame) -> DataFrame:
    """Pair each visit with the trip's next visit, whose columns are prefixed with `next_`.

    Visits without coordinates are skipped, and those with no next visit are dropped.
    """
    trip_window = Window.partitionBy("trip_id").orderBy("stop_sequence")
    next_cols = {
        f"next_{name}": lead(name).over(trip_window)
        for name in ("stop_sequence", "stop_id", "arrival_s", *STOP_COORDS)
    }
    return (
        visits.filter(has_coordinates())
        .withColumns(next_cols)
        .dropna(subset="next_stop_id")
    )


def due_trips(
    trips: DataFrame, calendar: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the distinct `trip_id`, `route_id` and `service_date` scheduled in a date range."""
    day = col("service_date")
    service_days = (
        calendar.withColumn("service_date", explode(sequence(lit(start), lit(end))))
        .filter(array(*WEEKDAYS)[weekday(day)] == 1)
        .filter(
            date_format(day, "yyyyMMdd").between(col("start_date"), col("end_date"))
        )
        .select("service_id", "service_date")
        .distinct()
    )
    planned = trips.join(service_days, "service_id")
    return (
        planned.select("trip_id", "route_id", "service_date")
        .dropna(subset="trip_id")
        .distinct()
    )
