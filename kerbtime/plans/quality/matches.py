"""Data quality checks for the mart's ping-to-stop matches."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    isnotnull,
    row_number,
    sqrt,
    when,
)

from kerbtime.functions.clock import delay_minutes
from kerbtime.operators.joins import (
    join_null_safe,
    repartition_by_keys,
    estimate_num_partitions,
)
from kerbtime.operators.ranks import MEDIAN, quantile, build_ranked_histogram
from kerbtime.plans.punctuality.mart import NEAR_STOP_RADIUS_M, RUN_KEY
from kerbtime.scratch import materialize


def match_quality_by_route(
    mart: DataFrame, radius_m: float = NEAR_STOP_RADIUS_M
) -> DataFrame:
    """Report each route's ties, match distances and mean delay with and without distant matches."""
    matches = materialize(
        mart.select(
            "route_id",
            *RUN_KEY,
            "stop_id",
            "min_distance",
            delay_minutes().alias("delay")
        ),
        "matches",
    )
    visit_keys = [*RUN_KEY, "stop_id"]
    num_partitions = estimate_num_partitions(matches)
    # Visit keys are mostly unique, so a distinct count would hold almost a full split in memory.
    is_first = (
        row_number().over(Window.partitionBy(*visit_keys, "route_id").orderBy("delay"))
        == 1
    )
    keys_not_null = reduce(and_, map(isnotnull, visit_keys))
    flagged = repartition_by_keys(matches, visit_keys, num_partitions).withColumn(
        "is_extra", ~(is_first & keys_not_null)
    )
    is_near = col("min_distance") <= radius_m
    totals = flagged.groupBy("route_id").agg(
        count("*").alias("mart_rows"),
        count_if("is_extra").alias("extra_rows"),
        count_if(is_near).alias("near_rows"),
        F.max("min_distance").alias("max_distance"),
        avg("delay").alias("avg_delay"),
        avg(when(is_near, col("delay"))).alias("near_avg_delay"),
    )
    # Buckets are narrow at short distances, where most matches fall, and widen with distance.
    bucket = floor(sqrt("min_distance") * 8)
    medians = (
        build_ranked_histogram(
            matches, ["route_id"], "min_distance", bucket=bucket, tasks=num_partitions
        )
        .groupBy("route_id")
        .agg(quantile("min_distance", MEDIAN).alias("median_distance"))
    )
    return join_null_safe(totals, medians, ["route_id"]).select(
        "route_id",
        "mart_rows",
        "extra_rows",
        "near_rows",
        "median_distance",
        "max_distance",
        "avg_delay",
        "near_avg_delay",
    )
