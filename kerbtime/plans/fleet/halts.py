"""Observed stop locations and dwell times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    lag,
    row_number,
    when,
)

from kerbtime.functions import geo
from kerbtime.functions.geo import BUS_COORDS, STOP_COORDS
from kerbtime.operators.dedupe import deduplicate
from kerbtime.operators.ranks import MEDIAN, quantile, build_ranked_histogram
from kerbtime.operators.sequences import series_number
from kerbtime.plans.staging.timetable import is_intermediate, has_coordinates
from kerbtime.plans.staging.tracks import VEHICLE_RUN_KEY, join_fixes_to_timetable
from kerbtime.scratch import materialize


def _get_trip_stops(visits: DataFrame) -> DataFrame:
    return (
        visits.filter(has_coordinates())
        .select("trip_id", "stop_id", *STOP_COORDS)
        .distinct()
    )


def detect_misplaced_stops(
    fixes: DataFrame,
    visits: DataFrame,
    search_radius_m: float = 150,
    min_halts: int = 5,
    tolerance_m: float = 40,
    claims: DataFrame | None = None,
) -> DataFrame:
    """Compute each stop's median halt location and its distance from the published location."""
    halts = fixes.filter((col("speed") == 0) & col("trip_id").isNotNull())
    candidates = join_fixes_to_timetable(
        halts,
        _get_trip_stops(visits),
        geo.within_distance(BUS_COORDS, STOP_COORDS, search_radius_m),
        claims=claims,
    )
    nearest_matches = deduplicate(
        candidates,
        ["epoch", "vehicle_id"],
        [geo.haversine(BUS_COORDS, STOP_COORDS), "stop_id"],
    )

    stop_keys = ["stop_id", *STOP_COORDS]
    coordinates = materialize(
        nearest_matches.select(*stop_keys, *BUS_COORDS), "halts"
    ).unpivot(stop_keys, list(BUS_COORDS), "axis", "degrees")
    bucket = floor(col("degrees") * 10_000)
    observed_coords = ("observed_lat", "observed_lon")
    return (
        build_ranked_histogram(
            coordinates, [*stop_keys, "axis"], "degrees", bucket=bucket
        )
        .filter(col("n_group") >= min_halts)
        .groupBy(*stop_keys, "axis", col("n_group").alias("halts"))
        .agg(quantile("degrees", MEDIAN).alias("median"))
        .groupBy(*stop_keys, "halts")
        .agg(
            *(
                F.max(when(col("axis") == axis, col("median"))).alias(name)
                for axis, name in zip(BUS_COORDS, observed_coords)
            )
        )
        .withColumn("offset_m", geo.distance_m(observed_coords, STOP_COORDS))
        .withColumn("misplaced", col("offset_m") > tolerance_m)
        .drop(*STOP_COORDS)
    )


def compute_stop_dwell_times(
    fixes: DataFrame,
    visits: DataFrame,
    stop_radius_m: float = 40,
    max_gap: int = 120,
    long_dwell_seconds: int = 60,
    claims: DataFrame | None = None,
) -> DataFrame:
    """Summarise dwell times per intermediate stop, from a bus's first to its last fix there."""
    run_window = Window.partitionBy(*VEHICLE_RUN_KEY).orderBy("epoch")
    # Skip a fix number after each reporting gap, so each stay is a series of consecutive numbers.
    numbered_fixes = (
        fixes.dropna(subset="trip_id")
        .select(*VEHICLE_RUN_KEY, "epoch", *BUS_COORDS)
        .withColumn("follows", col("epoch") - lag("epoch").over(run_window) <= max_gap)
        .withColumn(
            "fix_no",
            row_number().over(run_window) + series_number(col("follows"), run_window),
        )
    )
    stops = _get_trip_stops(visits.filter(is_intermediate()))
    stop_window = Window.partitionBy("stop_id", *VEHICLE_RUN_KEY).orderBy("epoch")
    return (
        join_fixes_to_timetable(
            numbered_fixes,
            stops,
            geo.within_distance(BUS_COORDS, STOP_COORDS, stop_radius_m),
            claims=claims,
        )
        .withColumn("stay", col("fix_no") - row_number().over(stop_window))
        .groupBy("stop_id", *VEHICLE_RUN_KEY, "stay")
        .agg((F.max("epoch") - F.min("epoch")).alias("dwell"))
        .groupBy("stop_id")
        .agg(
            count("*").alias("stays"),
            count_if(col("dwell") >= long_dwell_seconds).alias("long_stays"),
            avg("dwell").alias("avg_dwell_seconds"),
            F.max("dwell").alias("max_dwell_seconds"),
        )
    )
