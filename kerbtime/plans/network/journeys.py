"""Timetable-based journey planning.

Each search iteration adds one ride by scanning trips from their first boardable visit, as in
Delling, Pajor and Werneck's RAPTOR. This avoids enumerating every pair of stops on a trip.
"""

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lead, lit, stack, when

from kerbtime.operators.graphs import page_rank
from kerbtime.scratch import materialize, materialize_with_metric

_NODE_KEY = ("on_foot", "place")


def get_route_stops(visits: DataFrame, trips: DataFrame, route_id: str) -> DataFrame:
    """Return the distinct `stop_id` values served by the route."""
    route_trips = trips.filter(col("route_id") == route_id)
    return visits.join(route_trips, "trip_id", "left_semi").select("stop_id").distinct()


def _with_interchange(df: DataFrame, clusters: DataFrame) -> DataFrame:
    """Add each stop's `interchange`, falling back to `stop_id` for unknown stops."""
    joined = df.join(clusters.select("stop_id", "cluster_id"), "stop_id", "left")
    return joined.withColumn("interchange", coalesce("cluster_id", "stop_id")).drop(
        "cluster_id"
    )


def compute_min_rides(
    visits: DataFrame, clusters: DataFrame, origins: DataFrame
) -> DataFrame:
    """Compute the minimum `rides` from any origin to each known stop, or null if unreachable.

    Times are ignored, and walking within an interchange does not count as a ride.
    """
    clusters = materialize(clusters.select("stop_id", "cluster_id"), "clusters")
    stop_visits = materialize(
        _with_interchange(visits, clusters).select(
            "interchange", "trip_id", "stop_sequence"
        ),
        "calls",
    )
    start = _with_interchange(origins, clusters).select(
        "interchange", lit(0).alias("rides")
    )
    reached = materialize(start.distinct(), "reached")

    for rides in itertools.count(1):
        boardings = (
            stop_visits.join(
                reached.filter(col("rides") == rides - 1), "interchange", "left_semi"
            )
            .groupBy("trip_id")
            .agg(F.min("stop_sequence").alias("boarded_at"))
        )
        alightings = (
            stop_visits.join(boardings, "trip_id")
            .filter(col("stop_sequence") > col("boarded_at"))
            .select("interchange", lit(rides).alias("rides"))
        )
        reached, frontier_size = materialize_with_metric(
            reached.union(alightings)
            .groupBy("interchange")
            .agg(F.min("rides").alias("rides")),
            "reached",
            count_if(col("rides") == rides),
        )
        if not frontier_size:
            break
    by_cluster = reached.withColumnRenamed("interchange", "cluster_id")
    return clusters.join(by_cluster, "cluster_id", "left").select("stop_id", "rides")


def _explode_to_nodes(df: DataFrame) -> DataFrame:
    """Expand each row into a stop node and an `on_foot` node covering its whole interchange."""
    nodes = stack(lit(2), lit(False), "stop_id", lit(True), "interchange")
    return df.select("*", nodes.alias(*_NODE_KEY))


def _get_earliest_labels(labels: DataFrame) -> tuple[DataFrame, float]:
    """Return the earliest `second` per node and the number of improved (`new`) labels."""
    best = F.min("second")
    previous_best = F.min(when(~col("new"), col("second")))
    earliest_labels = labels.groupBy(*_NODE_KEY).agg(
        best.alias("second"), (~best.eqNullSafe(previous_best)).alias("new")
    )
    return materialize_with_metric(earliest_labels, "labels", count_if("new"))


def earliest_arrivals(
    visits: DataFrame,
    clusters: DataFrame,
    origins: DataFrame,
    start_s: int,
    walk_seconds: int = 120,
) -> DataFrame:
    """Compute the earliest arrival time in seconds at each stop reachable from the origins.

    `visits` must contain only trips that run on the service day. Same-stop transfers take no time,
    and walking to another stop in the interchange takes `walk_seconds`.
    """
    clusters = materialize(clusters.select("stop_id", "cluster_id"), "clusters")
    upcoming_visits = visits.filter(col("departure_s") >= start_s).select(
        "trip_id", "stop_sequence", "stop_id", "arrival_s", "departure_s"
    )
    stop_visits = materialize(_with_interchange(upcoming_visits, clusters), "calls")

    def build_labels(arrivals: DataFrame) -> DataFrame:
        arrival_s = col("arrival_s") + when(col("on_foot"), walk_seconds).otherwise(0)
        return _explode_to_nodes(arrivals).select(
            *_NODE_KEY, arrival_s.alias("second"), lit(True).alias("new")
        )

    origin_arrivals = origins.withColumn("arrival_s", lit(start_s).cast("bigint"))
    labels, improved_count = _get_earliest_labels(
        build_labels(_with_interchange(origin_arrivals, clusters))
    )
    can_alight = [
        col("trip_id") == col("boarded_trip"),
        col("stop_sequence") > col("boarded_at"),
        col("arrival_s") >= col("boarded_s"),
    ]
    while improved_count:
        boardings = (
            _explode_to_nodes(stop_visits)
            .join(labels.filter("new"), list(_NODE_KEY))
            .filter(col("second") <= col("departure_s"))
            .select("trip_id", "stop_sequence", "departure_s")
            .toDF("boarded_trip", "boarded_at", "boarded_s")
        )
        alightings = build_labels(stop_visits.join(boardings, can_alight, "left_semi"))
        labels, improved_count = _get_earliest_labels(
            labels.withColumn("new", lit(False)).union(alightings)
        )

    walking_labels = clusters.toDF("stop_id", "place").join(
        labels.filter("on_foot"), "place"
    )
    return (
        labels.filter("not on_foot")
        .withColumn("stop_id", col("place"))
        .unionByName(walking_labels)
        .groupBy("stop_id")
        .agg(F.min("second").alias("earliest_s"))
        .withColumn("travel_seconds", col("earliest_s") - start_s)
    )


def build_interchange_edges(visits: DataFrame, clusters: DataFrame) -> DataFrame:
    """Build each trip's `source` to `target` edges between interchanges, skipping unknown stops."""
    next_cluster = lead("cluster_id").over(
        Window.partitionBy("trip_id").orderBy("stop_sequence")
    )
    return (
        visits.join(clusters.select("stop_id", "cluster_id"), "stop_id")
        .select(
            "trip_id", col("cluster_id").alias("source"), next_cluster.alias("target")
        )
        .filter(col("source") != col("target"))
    )


def stop_importance(
    visits: DataFrame, clusters: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute each interchange's PageRank, weighting edges by their scheduled traversal count."""
    clusters = materialize(clusters.select("stop_id", "cluster_id"), "clusters")
    edges = (
        build_interchange_edges(visits, clusters)
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    interchanges = clusters.select(col("cluster_id").alias("node")).distinct()
    return page_rank(interchanges, edges, iterations).select(
        col("node").alias("cluster_id"), col("outgoing").alias("departures"), "score"
    )
