"""Detect position anomalies: GPS errors and actual detours."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, timestamp_seconds

from kerbtime.functions import geo
from kerbtime.functions.geo import BUS_COORDS, STOP_COORDS
from kerbtime.plans.staging.timetable import NEXT_STOP_COORDS, build_trip_segments
from kerbtime.plans.staging.tracks import (
    VEHICLE_RUN_KEY,
    MAX_SPEED,
    join_fixes_to_timetable,
    with_fix_deltas,
)
from kerbtime.scratch import materialize


def detect_gps_spikes(fixes: DataFrame, max_speed: float = MAX_SPEED) -> DataFrame:
    """Return fixes whose implied incoming and outgoing speeds both exceed `max_speed`."""
    next_fix_coords = ("following.latitude", "following.longitude")
    seconds_to_next = col("following.epoch") - col("epoch")
    return (
        with_fix_deltas(fixes.drop("route_id", "bearing", "speed"))
        .select(
            "vehicle_id",
            timestamp_seconds("epoch").alias("position_timestamp"),
            "trip_id",
            *BUS_COORDS,
            (col("step_m") / col("gap_seconds")).alias("speed_in"),
            (geo.distance_m(BUS_COORDS, next_fix_coords) / seconds_to_next).alias(
                "speed_out"
            ),
        )
        .filter((col("speed_in") > max_speed) & (col("speed_out") > max_speed))
    )


def detect_off_route_episodes(
    fixes: DataFrame,
    visits: DataFrame,
    max_offset_m: float = 200,
    min_fixes: int = 3,
    claims: DataFrame | None = None,
) -> DataFrame:
    """Find series of consecutive fixes more than `max_offset_m` from the trip's stop polyline.

    An anti-join eliminates most fixes at the first nearby segment. Exact offsets are computed
    only for the few that remain.
    """
    segments = materialize(
        build_trip_segments(visits).select("trip_id", *STOP_COORDS, *NEXT_STOP_COORDS),
        "segments",
    )
    run_window = Window.partitionBy(*VEHICLE_RUN_KEY).orderBy("epoch")
    numbered_fixes = (
        fixes.dropna(subset="trip_id")
        .select(*VEHICLE_RUN_KEY, "epoch", *BUS_COORDS)
        .withColumns(
            {
                "fix_no": row_number().over(run_window),
                "cos": geo.cos_latitude(BUS_COORDS),
            }
        )
    )
    offset_m = geo.closest_approach(
        BUS_COORDS, STOP_COORDS, NEXT_STOP_COORDS, "cos"
    ).metres
    is_in_bbox = geo.within_segment_bbox(
        BUS_COORDS, STOP_COORDS, NEXT_STOP_COORDS, "cos", max_offset_m
    )
    is_near_segment = is_in_bbox & (offset_m <= max_offset_m)
    off_route_fixes = materialize(
        join_fixes_to_timetable(
            numbered_fixes, segments, is_near_segment, "left_anti", claims
        ),
        "astray",
    )
    return (
        join_fixes_to_timetable(off_route_fixes, segments)
        .groupBy(*VEHICLE_RUN_KEY, "epoch", "fix_no")
        .agg(F.min(offset_m).alias("offset_m"))
        .withColumn("episode", col("fix_no") - row_number().over(run_window))
        .groupBy(*VEHICLE_RUN_KEY, "episode")
        .agg(
            timestamp_seconds(F.min("epoch")).alias("started_at"),
            timestamp_seconds(F.max("epoch")).alias("ended_at"),
            count("*").alias("fixes"),
            F.max("offset_m").alias("max_offset_m"),
        )
        .filter(col("fixes") >= min_fixes)
        .select(
            "vehicle_id",
            "started_at",
            "ended_at",
            "trip_id",
            "position_date",
            "fixes",
            "max_offset_m",
        )
    )
