"""Pairwise overlap between routes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from kerbtime.operators.joins import join_salted
from kerbtime.plans.network.journeys import build_interchange_edges
from kerbtime.scratch import materialize

_EDGE_KEY = ["source", "target"]


def route_overlap(
    visits: DataFrame, clusters: DataFrame, trips: DataFrame
) -> DataFrame:
    """For each ordered route pair, compute the fraction of the first route's edges that both use.

    An edge (link) connects consecutive interchanges. `sole_links` counts edges unique to the route.
    A route with no shared edges gets one row with a null `other_route_id`.
    """
    trip_routes = trips.select("trip_id", "route_id").dropna().distinct()
    trip_edges = build_interchange_edges(visits, clusters).join(trip_routes, "trip_id")
    edges = materialize(trip_edges.select("route_id", *_EDGE_KEY).distinct(), "links")
    edge_counts = edges.groupBy("route_id").agg(count("*").alias("links"))
    exclusive_counts = (
        edges.groupBy(*_EDGE_KEY)
        .agg(F.min("route_id").alias("route_id"), count("*").alias("routes"))
        .groupBy("route_id")
        .agg(count_if(col("routes") == 1).alias("sole_links"))
    )
    other_edges = edges.withColumnRenamed("route_id", "other_route_id")
    routes_differ = col("route_id") != col("other_route_id")
    salt = F.hash("route_id")
    # The self-join is quadratic in the number of routes per edge, so keep rows_per_task low.
    shared_counts = (
        join_salted(
            edges,
            other_edges,
            _EDGE_KEY,
            "inner",
            routes_differ,
            salt=salt,
            rows_per_task=64,
        )
        .groupBy("route_id", "other_route_id")
        .agg(count("*").alias("shared_links"))
    )
    return (
        edge_counts.join(exclusive_counts, "route_id", "left")
        .join(shared_counts, "route_id", "left")
        .select("route_id", "other_route_id", "links", "sole_links", "shared_links")
        .fillna(0)
        .withColumn("overlap", col("shared_links") / col("links"))
    )
