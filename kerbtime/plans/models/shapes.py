"""Route shape inference from many noisy, sparse GPS tracks.

A *direction* groups a route's trips that have the same endpoints and a similar stop order. Its
*reference path* is the polyline through the stops of the trip with the most stops. The path is only
used for linear referencing: it gives each fix a distance along the route, which aligns the runs.
The shape itself is the median bus position at each distance.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    floor,
    greatest,
    last,
    lead,
    lit,
    max_by,
    min_by,
    percentile_approx,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from kerbtime.functions import geo
from kerbtime.functions.geo import BUS_COORDS, STOP_COORDS
from kerbtime.operators.dedupe import deduplicate
from kerbtime.operators.joins import join_salted
from kerbtime.plans.staging.timetable import (
    NEXT_STOP_COORDS,
    has_coordinates,
    build_trip_segments,
)
from kerbtime.plans.staging.tracks import VEHICLE_RUN_KEY
from kerbtime.scratch import materialize

MAX_REFERENCE_OFFSET_M = 80
POINT_SPACING_M = 50
# A stop with none of a direction's fixes within this radius is treated as mislocated and excluded
# from that direction's reference path.
SERVED_STOP_RADIUS_M = 300
# Minimum support for a regular detour or variant: run count and share of the direction's runs.
MIN_RUNS = 3
MIN_RUN_SHARE = 0.1

_ENDPOINT_KEY = ("route_id", "origin_stop_id", "destination_stop_id")
_DIRECTION_KEY = (*_ENDPOINT_KEY, "like_trip_id")
_REFERENCE_PATH_KEY = ["route_id", "like_trip_id"]


def _infer_route_directions(route_trips: DataFrame, visits: DataFrame) -> DataFrame:
    """Return the endpoints and reference trip (`like_trip_id`) of each route's trips.

    Each stop-to-stop segment votes for the trip with the most stops that includes it. Trips are
    assigned by majority vote, which separates different loops and the two directions of a loop.
    """
    segments = materialize(
        build_trip_segments(visits).join(route_trips, "trip_id"), "hops"
    )
    trip_key = ["route_id", "trip_id"]
    segment_key = [*_ENDPOINT_KEY, "stop_id", "next_stop_id"]
    trips = segments.groupBy(*trip_key).agg(
        min_by("stop_id", "stop_sequence").alias("origin_stop_id"),
        max_by("next_stop_id", "stop_sequence").alias("destination_stop_id"),
        count("*").alias("hops"),
    )
    segments = segments.join(trips, trip_key)
    longest_trip = F.min(struct(-col("hops"), "trip_id"))["trip_id"].alias("fullest")
    votes = (
        segments.join(segments.groupBy(*segment_key).agg(longest_trip), segment_key)
        .groupBy(*_ENDPOINT_KEY, "trip_id", "hops", "fullest")
        .count()
    )
    majority_trip = F.max(when(2 * col("count") > col("hops"), col("fullest")))
    reference_trip = coalesce(majority_trip, "trip_id").alias("like_trip_id")
    return votes.groupBy(*_ENDPOINT_KEY, "trip_id").agg(reference_trip)


def _build_reference_paths(fixes: DataFrame, visits: DataFrame) -> DataFrame:
    """Build the segments between served stops, with their offset `start_m` along each path."""
    stops = visits.filter(has_coordinates()).selectExpr(
        "trip_id AS like_trip_id", "stop_sequence", *STOP_COORDS
    )
    is_near = geo.within_distance(BUS_COORDS, STOP_COORDS, SERVED_STOP_RADIUS_M)
    salt = xxhash64("vehicle_id", "epoch")
    length = col("length_m")
    path_window = Window.partitionBy(*_REFERENCE_PATH_KEY).orderBy("stop_sequence")
    return (
        join_salted(
            fixes,
            stops.hint("shuffle_hash"),
            ["like_trip_id"],
            "inner",
            is_near,
            salt=salt,
        )
        .select(*_REFERENCE_PATH_KEY, "stop_sequence", *STOP_COORDS)
        .distinct()
        .withColumns(
            {
                next_name: lead(name).over(path_window)
                for next_name, name in zip(NEXT_STOP_COORDS, STOP_COORDS)
            }
        )
        .dropna()
        .withColumn("length_m", geo.distance_m(STOP_COORDS, NEXT_STOP_COORDS))
        .select(
            *_REFERENCE_PATH_KEY,
            *STOP_COORDS,
            *NEXT_STOP_COORDS,
            length,
            (F.sum(length).over(path_window) - length).alias("start_m"),
            geo.heading(STOP_COORDS, NEXT_STOP_COORDS).alias("heading"),
        )
    )


def _point_index(metres: Column) -> Column:
    return floor(metres / POINT_SPACING_M)


def _project_onto_reference_paths(
    fixes: DataFrame, reference_paths: DataFrame
) -> DataFrame:
    """Assign each fix a `point` index along the reference path and its `detour`, if any.

    A detour is two or more consecutive off-path fixes. They are interpolated by time between the
    points where the bus left and rejoined the path. Isolated off-path fixes are dropped as GPS
    errors. Fixes before the first or after the last on-path fix are flagged as `overhang` and
    extrapolated by their distance from that fix.
    """
    projection = geo.closest_approach(BUS_COORDS, STOP_COORDS, NEXT_STOP_COORDS, "cos")
    matches_segment = (
        geo.within_segment_bbox(
            BUS_COORDS, STOP_COORDS, NEXT_STOP_COORDS, "cos", MAX_REFERENCE_OFFSET_M
        )
        & (projection.metres <= MAX_REFERENCE_OFFSET_M)
        & coalesce(geo.bearing_difference("bearing", "heading") <= 100, lit(True))
    )
    fixes = fixes.withColumn("cos", geo.cos_latitude(BUS_COORDS))
    salt = xxhash64("vehicle_id", "epoch")
    segments = reference_paths.hint("shuffle_hash")
    candidates = join_salted(
        fixes, segments, _REFERENCE_PATH_KEY, "left", matches_segment, salt=salt
    ).select(
        *_DIRECTION_KEY,
        *VEHICLE_RUN_KEY,
        "epoch",
        *BUS_COORDS,
        projection.metres.alias("offset_m"),
        (col("start_m") + projection.share * col("length_m")).alias("along_m"),
    )

    anchor = when(
        col("along_m").isNotNull(), struct("along_m", "epoch", "fix_no", *BUS_COORDS)
    )
    run_window = Window.partitionBy(*VEHICLE_RUN_KEY)
    anchored = (
        deduplicate(
            candidates.repartition(*VEHICLE_RUN_KEY),
            [*VEHICLE_RUN_KEY, "epoch"],
            ["offset_m", "along_m"],
        )
        .withColumn("fix_no", row_number().over(run_window.orderBy("epoch")))
        .withColumn("left", last(anchor, True).over(run_window.orderBy("epoch")))
        .withColumn("back", last(anchor, True).over(run_window.orderBy(desc("epoch"))))
    )

    def anchor_delta(name: str) -> Column:
        return col(f"back.{name}") - col(f"left.{name}")

    def delta_from_exit(name: str) -> Column:
        return col(name) - col(f"left.{name}")

    is_detour = (anchor_delta("fix_no") > 2) & (anchor_delta("along_m") > 0)
    progress = try_divide(delta_from_exit("epoch"), anchor_delta("epoch"))
    interpolated_m = when(
        is_detour, col("left.along_m") + progress * anchor_delta("along_m")
    )
    lead_in, lead_out = (
        col(f"{end}.along_m")
        + sign * geo.distance_m(BUS_COORDS, [f"{end}.{name}" for name in BUS_COORDS])
        for end, sign in (("back", -1), ("left", 1))
    )
    is_overhang = col("left").isNull() | col("back").isNull()
    extrapolated_m = when(is_overhang, coalesce(lead_in, lead_out))
    detour_bounds = (
        _point_index(col(f"{end}.along_m")).alias(end) for end in ("left", "back")
    )
    (north, east), (fix_north, fix_east) = map(anchor_delta, BUS_COORDS), map(
        delta_from_exit, BUS_COORDS
    )
    return anchored.select(
        *_DIRECTION_KEY,
        *VEHICLE_RUN_KEY,
        *BUS_COORDS,
        _point_index(coalesce("along_m", interpolated_m, extrapolated_m)).alias(
            "point"
        ),
        is_overhang.alias("overhang"),
        when(is_detour, struct(*detour_bounds)).alias("detour"),
        (north * fix_east - east * fix_north).alias("rightward"),
    ).dropna(subset="point")


def _has_min_support() -> Column:
    return (col("runs") >= MIN_RUNS) & (col("runs") >= MIN_RUN_SHARE * col("line_runs"))


def _assign_detour_sections(
    projected_fixes: DataFrame, run_counts: DataFrame
) -> DataFrame:
    """Assign each detour the `section` it bypasses, or null for a one-off detour.

    A section is a contiguous part of the reference path that buses regularly bypass on one side.
    """
    detours = (
        projected_fixes.dropna(subset="detour")
        .groupBy(*_DIRECTION_KEY, *VEHICLE_RUN_KEY, "detour")
        .agg((F.sum("rightward") > 0).alias("on_right"))
    )
    side_key = [*_DIRECTION_KEY, "on_right"]
    island_id = col("point") - row_number().over(
        Window.partitionBy(*side_key).orderBy("point")
    )
    sections = (
        detours.withColumn("point", explode(sequence("detour.left", "detour.back")))
        .groupBy(*side_key, "point")
        .agg(count("*").alias("runs"))
        .join(run_counts, list(_DIRECTION_KEY))
        .filter(_has_min_support())
        .select(
            *side_key,
            "point",
            struct("on_right", island_id.alias("island")).alias("section"),
        )
    )
    midpoint = floor((col("detour.left") + col("detour.back")) / 2)
    return detours.withColumn("point", midpoint).join(
        sections, [*side_key, "point"], "left"
    )


def learn_route_shapes(fixes: DataFrame, visits: DataFrame) -> DataFrame:
    """Return shape points about 50 m apart for each regular variant of each route and direction.

    Runs that bypass the same sections form a variant; runs with a one-off detour are excluded.
    Variants are numbered from 1 by descending `runs`, and `fixes` is each point's sample size.
    The shape extends past the terminal stops where buses regularly do.
    """
    trip_key = ["route_id", "trip_id"]
    salt = xxhash64("vehicle_id", "epoch")
    in_service = materialize(fixes.dropna(subset=trip_key).drop("speed"), "fixes")
    directions = materialize(
        _infer_route_directions(in_service.select(*trip_key).distinct(), visits),
        "directions",
    )
    direction_fixes = join_salted(in_service, directions, trip_key, salt=salt)
    reference_paths = materialize(
        _build_reference_paths(direction_fixes, visits), "spines"
    )
    projected_fixes = materialize(
        _project_onto_reference_paths(direction_fixes, reference_paths), "placed_fixes"
    )

    run_key = [*_DIRECTION_KEY, *VEHICLE_RUN_KEY]
    runs = projected_fixes.select(*run_key).distinct()
    run_counts = runs.groupBy(*_DIRECTION_KEY).agg(count("*").alias("line_runs"))
    run_variants = materialize(
        runs.join(_assign_detour_sections(projected_fixes, run_counts), run_key, "left")
        .groupBy(*run_key)
        .agg(
            sort_array(collect_set("section")).alias("sections"),
            (count("section") == count("detour")).alias("is_usual"),
        )
        .filter("is_usual"),
        "run_variants",
    )
    rank_window = Window.partitionBy(*_DIRECTION_KEY).orderBy(desc("runs"), "sections")
    variants = (
        run_variants.groupBy(*_DIRECTION_KEY, "sections")
        .agg(count("*").alias("runs"))
        .join(run_counts, list(_DIRECTION_KEY))
        .filter(_has_min_support())
        .withColumn("variant", row_number().over(rank_window))
    )

    medians = (percentile_approx(name, 0.5, 100).alias(name) for name in BUS_COORDS)
    variant_window = Window.partitionBy(*_DIRECTION_KEY, "variant").orderBy("point")
    has_min_fixes = col("fixes") >= greatest(lit(MIN_RUNS), MIN_RUN_SHARE * col("runs"))
    points = (
        projected_fixes.join(run_variants.hint("shuffle_hash"), run_key)
        .groupBy(*_DIRECTION_KEY, "sections", "point", "overhang")
        .agg(*medians, count("*").alias("fixes"))
        .join(variants, [*_DIRECTION_KEY, "sections"])
        .filter(~col("overhang") | has_min_fixes)
    )
    return deduplicate(
        points, [*_DIRECTION_KEY, "variant", "point"], ["overhang"]
    ).select(
        *_DIRECTION_KEY,
        "variant",
        "runs",
        (col("runs") / col("line_runs")).alias("share"),
        row_number().over(variant_window).alias("point_no"),
        *BUS_COORDS,
        "fixes",
    )
