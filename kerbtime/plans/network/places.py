"""Proximity analysis: nearest stops, stop clusters and delay hot spots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    lit,
    struct,
    timestamp_seconds,
    xxhash64,
)

from kerbtime.functions.geo import BUS_COORDS, STOP_COORDS, distance_m
from kerbtime.operators.dedupe import deduplicate
from kerbtime.operators.joins import join_salted
from kerbtime.operators.proximity import cluster_single_linkage, join_within_distance
from kerbtime.plans.reports.dashboard import mean_delay, rollup_aggregates
from kerbtime.plans.staging.timetable import has_coordinates
from kerbtime.scratch import materialize


def nearest_stop(
    fixes: DataFrame, stops: DataFrame, max_metres: float = 500
) -> DataFrame:
    """Find the nearest stop in the network for each fix, or null if none is within `max_metres`."""
    locations = (
        stops.filter(has_coordinates())
        .groupBy(*STOP_COORDS)
        .agg(F.min("stop_id").alias("stop_id"))
    )
    candidates = join_within_distance(
        fixes, BUS_COORDS, locations, STOP_COORDS, max_metres, how="left"
    ).select(
        "vehicle_id",
        timestamp_seconds("epoch").alias("position_timestamp"),
        "stop_id",
        distance_m(BUS_COORDS, STOP_COORDS).alias("distance_m"),
    )
    return deduplicate(
        candidates, ["position_timestamp", "vehicle_id"], ["distance_m", "stop_id"]
    )


def stop_clusters(stops: DataFrame, walk_m: float = 100) -> DataFrame:
    """Group stops into interchanges by single-linkage clustering within `walk_m` metres."""
    stops = materialize(stops, "directory")
    geocoded = stops.filter(has_coordinates())
    members = materialize(
        geocoded.join(
            cluster_single_linkage(geocoded, STOP_COORDS, walk_m), list(STOP_COORDS)
        ),
        "members",
    )
    interchanges = members.groupBy("cluster").agg(
        F.min("stop_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
        (bool_or("in_main") & bool_or("in_feeder")).alias("both_feeds"),
    )
    missing_coords = stops.filter(~has_coordinates()).select(
        "stop_id",
        col("stop_id").alias("cluster_id"),
        lit(1).cast("bigint").alias("cluster_size"),
        (col("in_main") & col("in_feeder")).alias("both_feeds"),
    )
    clustered = join_salted(
        members, interchanges, ["cluster"], salt=xxhash64("stop_id")
    )
    return clustered.select(*missing_coords.columns).unionByName(missing_coords)


def delay_hot_spots(
    heatmap: DataFrame,
    min_arrivals: int = 5,
    excess_minutes: int = 1,
    link_m: float = 600,
) -> DataFrame:
    """Cluster locations whose mean delay exceeds the network mean by more than `excess_minutes`."""
    locations = materialize(
        heatmap.select(*STOP_COORDS, "arrivals", "total_delay"), "locations"
    )
    network_totals = locations.agg(*rollup_aggregates()).first()
    # Cross-multiply to compare means exactly, so a location right at the threshold is excluded.
    delay, arrivals = (
        col(name).cast("decimal(18,0)") for name in ("total_delay", "arrivals")
    )
    is_late = (delay - excess_minutes * arrivals) * (
        network_totals.arrivals or 0
    ) > arrivals * (network_totals.total_delay or 0)
    late_locations = locations.filter((col("arrivals") >= min_arrivals) & is_late)
    return (
        late_locations.join(
            cluster_single_linkage(late_locations, STOP_COORDS, link_m),
            list(STOP_COORDS),
        )
        .groupBy("cluster")
        .agg(
            F.min(struct(*STOP_COORDS)).alias("anchor"),
            count("*").alias("locations"),
            *rollup_aggregates(),
        )
        .select(
            col("anchor.stop_lat").alias("anchor_lat"),
            col("anchor.stop_lon").alias("anchor_lon"),
            "locations",
            "arrivals",
            "total_delay",
            mean_delay(),
        )
    )
