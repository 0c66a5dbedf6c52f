"""Delay pattern models: route clustering and additive route, hour and weekday effects."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    avg,
    coalesce,
    collect_list,
    explode,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
    try_element_at,
    weekday,
    when,
    zip_with,
)

from kerbtime.functions import array_literal
from kerbtime.operators.kmeans import fit_centres, nearest_centre
from kerbtime.scratch import materialize

# Inclusive hour range of each time band.
TIME_BANDS = {
    "morning": (5, 9),
    "midday": (10, 15),
    "evening": (16, 19),
    "night": (20, 22),
}

# Time factor levels share one index: hours 0 to 23, followed by Monday to Sunday.
_HOURS = 24
_TIME_LEVELS = _HOURS + 7


def route_delay_profiles(arrivals: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Compute each route's mean delay in four time bands and assign it a k-means `cluster`.

    Bands with no arrivals are imputed with the route's overall mean. Clusters are numbered from 1,
    ordered by their minimum route id.
    """
    hour = F.hour("planned_arrival_time")
    delay = F.col("delay_seconds")
    band_means = (
        coalesce(avg(when(hour.between(*hours), delay)), avg(delay)).alias(band)
        for band, hours in TIME_BANDS.items()
    )
    route_arrivals = arrivals.filter(F.col("route_id").isNotNull())
    profiles = materialize(
        route_arrivals.groupBy("route_id").agg(*band_means), "profiles"
    )

    centroids = fit_centres(profiles, list(TIME_BANDS), num_clusters)
    assigned = profiles.withColumn(
        "centre", nearest_centre(list(TIME_BANDS), centroids)
    )
    ordered = (
        assigned.groupBy("centre")
        .agg(F.min("route_id").alias("least"))
        .orderBy("least")
    )
    centroid_order = array_literal(
        [row.centre for row in ordered.take(num_clusters)], "int"
    )
    cluster = array_position(centroid_order, F.col("centre")).cast("int")
    return assigned.select(*profiles.columns, cluster.alias("cluster"))


def _solve_time_effects(
    cells: DataFrame, route_totals: DataFrame, penalty: float
) -> np.ndarray:
    """Solve the normal equations for the time effects after eliminating the route effects.

    Each arrival has exactly one route, so the route block is diagonal and its Schur complement is
    a sum over routes. Only that 31 by 31 matrix and 168 totals are collected to the driver.
    """
    matrix = penalty * np.eye(_TIME_LEVELS)
    rhs = np.zeros(_TIME_LEVELS)
    for levels, count, excess in cells.groupBy("levels").sum("n", "excess").collect():
        matrix[np.ix_(levels, levels)] += count
        rhs[levels] += excess

    weight = F.col("count") / (F.col("n") + penalty)
    schur_terms = (
        route_totals.select("*", posexplode("counts").alias("level", "count"))
        .groupBy("level")
        .agg(
            F.sum(weight * F.col("excess")),
            array(*(F.sum(weight * F.col("counts")[j]) for j in range(_TIME_LEVELS))),
        )
    )
    for level, excess, row in schur_terms.collect():
        matrix[level] -= row
        rhs[level] -= excess
    return np.linalg.solve(matrix, rhs)


def delay_factor_effects(arrivals: DataFrame, penalty: float = 10) -> DataFrame:
    """Estimate route, hour and weekday effects in seconds relative to the mean delay (`baseline`).

    Fits an exact ridge regression on all three factors jointly, so peak-hour delay is not
    attributed to a route that only runs at peak hours.
    """
    levels = array(F.hour("planned_arrival_time"), _HOURS + weekday("position_date"))
    cells = materialize(
        arrivals.filter(F.col("route_id").isNotNull())
        .groupBy("route_id", levels.alias("levels"))
        .agg(F.count("*").alias("n"), F.sum("delay_seconds").alias("delay")),
        "delay_cells",
    )
    baseline = lit(cells.agg(F.sum("delay") / F.sum("n")).first()[0]).cast("double")
    cells = cells.withColumn("excess", F.col("delay") - baseline * F.col("n"))

    by_level = cells.withColumn("level", explode("levels"))
    counts = map_from_entries(collect_list(struct("level", "n")))
    all_levels = sequence(lit(0), lit(_TIME_LEVELS - 1))
    # Each arrival has exactly one hour level, so summing over hours gives the route totals.
    hour_cols = {
        name: when(F.col("level") < _HOURS, F.col(name)) for name in ("n", "excess")
    }
    route_totals = (
        by_level.groupBy("route_id", "level")
        .agg(F.sum("n").alias("n"), F.sum("excess").alias("excess"))
        .groupBy("route_id")
        .agg(
            counts.alias("counts"),
            *(F.sum(col).alias(name) for name, col in hour_cols.items())
        )
        .withColumn(
            "counts",
            transform(
                all_levels, lambda i: coalesce(try_element_at("counts", i), lit(0))
            ),
        )
    )

    time_effects = array_literal(
        _solve_time_effects(cells, route_totals, penalty).tolist(), "double"
    )
    explained = aggregate(
        zip_with("counts", time_effects, lambda count, effect: count * effect),
        lit(0.0),
        lambda acc, x: acc + x,
    )
    route_rows = route_totals.select(
        lit("route").alias("factor"),
        F.col("route_id").alias("level"),
        F.col("n").alias("arrivals"),
        baseline.alias("baseline"),
        ((F.col("excess") - explained) / (F.col("n") + penalty)).alias(
            "effect_seconds"
        ),
    )
    level = F.col("level")
    hour_or_weekday = when(level < _HOURS, level).otherwise(level - _HOURS + 1)
    time_rows = (
        by_level.groupBy("level")
        .agg(F.sum("n").alias("arrivals"))
        .select(
            when(level < _HOURS, "hour").otherwise("weekday").alias("factor"),
            hour_or_weekday.cast("string").alias("level"),
            "arrivals",
            baseline.alias("baseline"),
            time_effects[level].alias("effect_seconds"),
        )
    )
    return route_rows.unionByName(time_rows)
