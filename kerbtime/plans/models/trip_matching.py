"""Match GPS tracks to scheduled trips using only positions and timestamps."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    covar_pop,
    explode,
    inline,
    lit,
    log1p,
    percentile_approx,
    pmod,
    stddev_pop,
    struct,
    timestamp_seconds,
    try_divide,
    weekday,
    when,
    xxhash64,
)

from kerbtime.functions import clock, geo
from kerbtime.functions.clock import DAY, LOCAL_ZONE, MINUTE
from kerbtime.functions.geo import BUS_COORDS, STOP_COORDS
from kerbtime.operators.dedupe import deduplicate
from kerbtime.operators.proximity import join_within_distance
from kerbtime.operators.sequences import single_report_span, join_spans, merge_spans
from kerbtime.plans.punctuality.mart import NEAR_STOP_RADIUS_M
from kerbtime.plans.staging.timetable import has_coordinates
from kerbtime.scratch import materialize

_TRACK_SEGMENT_KEY = ("vehicle_id", "first_s")
_FULL_DELAY_RANGE = (-DAY // 2, DAY // 2)
# Target array size. Stops with more visits than this are split across multiple rows.
CALLS_PER_ROW = 256


def _schedule_deviation(observed_s: Column, planned_s: Column) -> Column:
    """Return the signed delay in seconds from the planned time on the nearest day."""
    return pmod(observed_s - planned_s + DAY // 2, DAY) - DAY // 2


def _endpoint_delays() -> dict[str, Column]:
    """Return a track segment's start and end delays relative to the joined trip."""
    return {
        "start_delay": _schedule_deviation(col("began"), col("trip_start_s")),
        "end_delay": _schedule_deviation(col("ended"), col("trip_end_s")),
    }


def _build_trip_profiles(visits: DataFrame, earlier: DataFrame) -> DataFrame:
    """Return each trip's planned span, plus median delays and day types from `earlier` segments."""
    trips = visits.groupBy("trip_id").agg(
        count("stop_lat").alias("placed"),
        F.min("arrival_s").alias("trip_start_s"),
        F.max("arrival_s").alias("trip_end_s"),
    )
    median_delays = (
        percentile_approx(delay, 0.5, 100).alias(f"usual_{name}")
        for name, delay in _endpoint_delays().items()
    )
    trip_history = (
        earlier.join(trips, "trip_id")
        .groupBy("trip_id")
        .agg(collect_set("weekend").alias("weekends_run"), *median_delays)
    )
    return trips.join(trip_history, "trip_id", "left").fillna(0)


def _find_stop_passings(fixes: DataFrame, visits: DataFrame, zone: str) -> DataFrame:
    """Find when each track segment `passed` each nearby stop, using a grid-based spatial join."""
    stops = visits.filter(has_coordinates()).select("stop_id", *STOP_COORDS).distinct()
    nearest_epoch = F.min(struct(geo.haversine(BUS_COORDS, STOP_COORDS), "epoch"))[
        "epoch"
    ]
    return (
        join_within_distance(
            fixes, BUS_COORDS, stops.hint("merge"), STOP_COORDS, NEAR_STOP_RADIUS_M
        )
        .groupBy(*_TRACK_SEGMENT_KEY, "stop_id")
        .agg(clock.local_seconds(nearest_epoch, zone).alias("passed"))
    )


def _group_visits_by_stop(visits: DataFrame) -> DataFrame:
    """Collect visits that have coordinates into `calls` arrays by stop."""
    num_buckets = ceil(count("*").over(Window.partitionBy("stop_id")) / CALLS_PER_ROW)
    return (
        visits.filter(has_coordinates())
        .withColumn("part", pmod(xxhash64("trip_id", "arrival_s"), num_buckets))
        .groupBy("stop_id", "part")
        .agg(collect_list(struct("trip_id", "arrival_s")).alias("calls"))
        .drop("part")
    )


def _find_candidate_trips(
    passings: DataFrame, visits: DataFrame, delay_ranges: Sequence[tuple[int, int]]
) -> DataFrame:
    """Return candidate trips and their match statistics per track segment and delay range.

    Joining on stop limits candidates to trips that share a stop with the segment. Visit arrays are
    exploded after repartitioning by segment, so the expanded pairs are never shuffled.
    """
    planned = col("arrival_s").cast("bigint")
    delay = _schedule_deviation(col("passed"), planned)
    range_ids = (
        when(delay.between(*bounds), i) for i, bounds in enumerate(delay_ranges)
    )
    correlation = try_divide(
        covar_pop("passed", planned), stddev_pop("passed") * stddev_pop(planned)
    )
    # Encode (planned time, delay) as one number; a struct would force a sort-based aggregation.
    earliest = F.min(planned * DAY + delay + DAY // 2)
    # Force a sort-merge join: Spark sizes an array as one element and might broadcast the calls.
    return (
        passings.join(_group_visits_by_stop(visits).hint("merge"), "stop_id")
        .repartition(*_TRACK_SEGMENT_KEY)
        .select(*_TRACK_SEGMENT_KEY, "passed", inline("calls"))
        .withColumn("range_no", explode(array(*range_ids)))
        .dropna(subset="range_no")
        .groupBy(*_TRACK_SEGMENT_KEY, "trip_id", "range_no")
        .agg(
            count("*").alias("matched"),
            (F.max("passed") - F.min("passed")).alias("matched_seconds"),
            (pmod(earliest, DAY) - DAY // 2).alias("first_delay"),
            F.round(correlation, 6).alias("in_order"),
        )
        .drop("range_no")
    )


def _match_score() -> Column:
    """Score a candidate trip mainly on path similarity, adjusted for timing and trip history."""

    def log_penalty(seconds: Column, scale: int) -> Column:
        return log1p(F.abs(seconds) / scale) / 6

    delays = _endpoint_delays()
    path_score = col("matched") / col("placed") + 2 * col("explained") + col("in_order")
    timing_penalty = (
        log_penalty(col("first_delay"), MINUTE)
        + log_penalty(delays["start_delay"] - col("usual_start_delay"), MINUTE)
        + log_penalty(delays["end_delay"] - col("usual_end_delay"), 2 * MINUTE)
    )
    matches_day_type = array_contains("weekends_run", col("weekend"))
    return path_score - timing_penalty + when(matches_day_type, 1 / 3).otherwise(0)


def infer_missing_trips(
    fixes: DataFrame,
    visits: DataFrame,
    cutoff_date: date,
    max_gap: int = 10 * MINUTE,
    min_fixes: int = 20,
    zone: str = LOCAL_ZONE,
    typical_delay_range: tuple[int, int] = (-10 * MINUTE, 45 * MINUTE),
) -> DataFrame:
    """Find the best scheduled trip for each track segment starting on or after `cutoff_date`.

    A track segment is a bus's continuous series of fixes with the same reported trip, or none. The
    reported trip is returned for comparison but not used in matching. The inferred trip is null
    unless the bus passed several of its stops in order, over a substantial part of the segment.

    Segments are compared with trips at any time of day; schedule deviation only adds a growing
    penalty. Each trip is also scored on just the passings within `typical_delay_range`, so an
    outlier at another hour does not penalise it. The highest score across both ranges is selected.
    """
    fixes = materialize(
        fixes.select("vehicle_id", "epoch", "trip_id", *BUS_COORDS), "fixes"
    )
    has_min_fixes = col("reports") >= min_fixes
    spans = fixes.select("vehicle_id", "trip_id", *single_report_span("epoch"))
    segments = materialize(
        merge_spans(spans, "vehicle_id", max_gap, ["trip_id"], has_min_fixes)
        .filter(has_min_fixes)
        .withColumn("began", clock.local_seconds("first_s", zone))
        .withColumn("ended", clock.local_seconds("last_s", zone))
        .withColumn("weekend", weekday(clock.to_wall_date("began")) >= 5),
        "stretches",
    )
    cutoff_s = clock.midnight_seconds(lit(cutoff_date))
    unseen_segments = segments.filter(col("began") >= cutoff_s).withColumnRenamed(
        "trip_id", "reported_trip_id"
    )
    unseen_fixes = join_spans(
        fixes.drop("trip_id").filter(clock.local_seconds("epoch", zone) >= cutoff_s),
        unseen_segments.select(*_TRACK_SEGMENT_KEY, "last_s").hint("merge"),
        "vehicle_id",
        "epoch",
    )

    passings = materialize(_find_stop_passings(unseen_fixes, visits, zone), "passes")
    trip_profiles = materialize(
        _build_trip_profiles(visits, segments.filter(col("ended") < cutoff_s)), "habits"
    )
    time_coverage = try_divide("matched_seconds", col("ended") - col("began"))
    candidates = (
        _find_candidate_trips(
            passings, visits, [typical_delay_range, _FULL_DELAY_RANGE]
        )
        .filter(col("in_order") > 0)
        .join(
            unseen_segments.drop("reported_trip_id").hint("shuffle_hash"),
            list(_TRACK_SEGMENT_KEY),
        )
        .join(trip_profiles, "trip_id")
        .withColumn("explained", time_coverage)
        .filter("matched >= least(placed, 3) AND explained >= 1 / 3")
    )
    best_matches = deduplicate(
        candidates, _TRACK_SEGMENT_KEY, [_match_score().desc(), "trip_id"]
    ).select(*_TRACK_SEGMENT_KEY, "trip_id")
    return unseen_segments.join(best_matches, list(_TRACK_SEGMENT_KEY), "left").select(
        "vehicle_id",
        timestamp_seconds("first_s").alias("started_at"),
        col("reports").alias("fixes"),
        "reported_trip_id",
        col("trip_id").alias("inferred_trip_id"),
    )
