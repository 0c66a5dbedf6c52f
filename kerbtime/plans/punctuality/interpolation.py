"""Arrival interpolation. Buses report every 30 seconds, so they pass most stops between pings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, floor, lead

from kerbtime.functions import clock, geo
from kerbtime.functions.geo import BUS_COORDS, STOP_COORDS
from kerbtime.operators.dedupe import deduplicate
from kerbtime.plans.punctuality.mart import RUN_KEY
from kerbtime.plans.staging.positions import filter_valid_positions
from kerbtime.plans.staging.timetable import is_intermediate, has_coordinates

_LEG_END_COORDS = ("end_lat", "end_lon")


def interpolated_arrivals(
    positions: DataFrame,
    visits: DataFrame,
    max_leg_seconds: int = 120,
    radius_m: int = 100,
) -> DataFrame:
    """Estimate when a run came closest to each visit, as `passed_s` seconds since local midnight.

    Assumes straight-line travel at constant speed on each leg between consecutive pings.
    Distances are rounded to centimetres so that a tie at a shared endpoint goes to the earlier leg.
    """
    run_window = Window.partitionBy(*RUN_KEY).orderBy("epoch")
    legs = (
        filter_valid_positions(positions)
        .withColumns(
            {
                "end_lat": lead("latitude").over(run_window),
                "end_lon": lead("longitude").over(run_window),
                "leg_seconds": lead("epoch").over(run_window) - col("epoch"),
            }
        )
        .filter(col("leg_seconds") <= max_leg_seconds)
    )
    stops = visits.filter(has_coordinates() & is_intermediate()).withColumn(
        "cos", geo.cos_latitude(STOP_COORDS)
    )
    approach = geo.closest_approach(STOP_COORDS, BUS_COORDS, _LEG_END_COORDS, "cos")
    leg_start = col("wall_s") - clock.midnight_seconds("position_date")
    candidates = (
        legs.join(stops, "trip_id")
        .filter(
            geo.within_segment_bbox(
                STOP_COORDS, BUS_COORDS, _LEG_END_COORDS, "cos", radius_m
            )
        )
        .select(
            *RUN_KEY,
            "stop_sequence",
            "stop_id",
            (leg_start + approach.share * col("leg_seconds")).alias("passed_s"),
            floor(approach.metres * 100 + 0.5).alias("distance_cm"),
            "epoch",
        )
    )
    nearest = deduplicate(
        candidates, ["stop_sequence", *RUN_KEY], ["distance_cm", "epoch"]
    )
    return nearest.filter(col("distance_cm") <= radius_m * 100).drop("epoch")
