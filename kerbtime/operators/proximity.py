"""Distance-based spatial joins and clustering, implemented as equi-joins on a grid.

Grid cells are cubes in Earth-centred coordinates, so the antimeridian and poles are not edge cases.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    expr,
    floor,
    sequence,
    sqrt,
    struct,
)

from kerbtime.functions.geo import EARTH_RADIUS_M, Point, to_cartesian, within_distance
from kerbtime.operators.graphs import connected_components
from kerbtime.scratch import materialize

_AXES = ("_x", "_y", "_z")
_CUBES_PER_AXIS = 2**21


def _cube_id(indices: Sequence[Column], cube_size_m: float) -> Column:
    if (_CUBES_PER_AXIS - 4) * cube_size_m < 2 * EARTH_RADIUS_M:
        raise ValueError(
            f"A grid of {cube_size_m:.1f} m is too fine to be numbered with 64 bits."
        )
    x, y, z = indices
    return (x * _CUBES_PER_AXIS + y) * _CUBES_PER_AXIS + z


def _containing_cube_id(point: Point, cube_size_m: float) -> Column:
    return _cube_id(
        [floor(coord / cube_size_m) for coord in to_cartesian(point)], cube_size_m
    )


def _replicate_to_cubes(
    df: DataFrame, point: Point, radius_m: float, cube_size_m: float
) -> DataFrame:
    """Replicate each row to every cube (`_reached`) within `radius_m` of its point on each axis."""
    for axis, coord in zip(_AXES, to_cartesian(point)):
        indices = sequence(
            floor((coord - radius_m) / cube_size_m),
            floor((coord + radius_m) / cube_size_m),
        )
        df = df.withColumn(axis, indices)
    for axis in _AXES:
        df = df.withColumn(axis, explode_outer(axis))
    return df.withColumn(
        "_reached", _cube_id([col(axis) for axis in _AXES], cube_size_m)
    ).drop(*_AXES)


def join_within_distance(
    left: DataFrame,
    left_point: Point,
    right: DataFrame,
    right_point: Point,
    metres: float,
    extra_conditions: Sequence[Column] = (),
    how: str = "inner",
    cube_factor: float = 4.0,
) -> DataFrame:
    """Join rows whose points are at most `metres` apart and that satisfy `extra_conditions`.

    Each pair appears once. Rows of `right` are replicated to about three cubes, so it should be
    the smaller side. The two sides must not share column names.

    The cube size is `cube_factor` times `metres`. Larger cubes mean less replication but more
    candidate pairs, which pays off if equi-join keys in `extra_conditions` eliminate most of them.
    """
    cube_size_m = cube_factor * metres
    join_conditions = [
        col("_home") == col("_reached"),
        *extra_conditions,
        within_distance(left_point, right_point, metres),
    ]
    return (
        left.withColumn("_home", _containing_cube_id(left_point, cube_size_m))
        .join(
            _replicate_to_cubes(right, right_point, metres, cube_size_m),
            join_conditions,
            how,
        )
        .drop("_home", "_reached")
    )


def cluster_single_linkage(
    df: DataFrame, point: tuple[str, str], metres: float
) -> DataFrame:
    """Assign a `cluster` to each distinct location using single-linkage clustering.

    Locations at most `metres` apart are linked. They are binned into cubes small enough that all
    locations in a cube are linked, and the cubes become the graph's nodes. This bounds the number
    of edges in dense areas and avoids enumerating all their pairs of locations.
    """
    locations = materialize(
        df.select(*point)
        .distinct()
        .withColumn("node", _containing_cube_id(point, 0.99 * metres / math.sqrt(3))),
        "places",
    )
    components = connected_components(_find_cube_edges(locations, point, metres))
    return locations.join(components, "node", "left").select(
        *point, coalesce("component", "node").alias("cluster")
    )


def _find_cube_edges(
    locations: DataFrame, point: tuple[str, str], metres: float
) -> DataFrame:
    """Return the cube pairs in which a location in one is within `metres` of one in the other."""
    cartesian_locations = locations.withColumns(dict(zip(_AXES, to_cartesian(point))))
    bounding_boxes = cartesian_locations.groupBy(col("node").alias("target")).agg(
        F.min(struct(*point)).alias("member"),
        *(F.min(axis).alias(f"{axis}_low") for axis in _AXES),
        *(F.max(axis).alias(f"{axis}_high") for axis in _AXES),
    )
    # A location linked to any member of a cube is within 2 * metres of all its members.
    member_point = (f"member.{point[0]}", f"member.{point[1]}")
    cube_size_m = 4.0 * metres
    bbox_gaps = [
        expr(f"greatest({axis}_low - {axis}, {axis} - {axis}_high, 0)")
        for axis in _AXES
    ]
    candidates = (
        cartesian_locations.withColumn(
            "_reached", _containing_cube_id(point, cube_size_m)
        )
        .join(
            _replicate_to_cubes(bounding_boxes, member_point, 2 * metres, cube_size_m),
            "_reached",
        )
        .filter(col("node") < col("target"))
        .filter(sqrt(sum(gap * gap for gap in bbox_gaps)) <= metres + 0.001)
    )
    # The semi-join short-circuits at the first location in the target cube that is within range.
    other_locations = locations.toDF("other_lat", "other_lon", "other_node")
    join_conditions = [
        col("target") == col("other_node"),
        within_distance(point, ("other_lat", "other_lon"), metres),
    ]
    return (
        candidates.join(other_locations, join_conditions, "left_semi")
        .select(col("node").alias("source"), "target")
        .distinct()
    )
