"""Spherical Earth geometry. A *point* is a pair of latitude and longitude columns, in degrees."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    concat,
    cos,
    degrees,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    pmod,
    radians,
    sin,
    sqrt,
    try_divide,
)

from kerbtime.functions import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_008.8
# Rounded down so that converting metres to degrees never underestimates a latitude range.
METRES_PER_DEGREE = 111_195

Point = tuple[ColumnOrName, ColumnOrName]
BUS_COORDS: Point = ("latitude", "longitude")
STOP_COORDS: Point = ("stop_lat", "stop_lon")


def _point_columns(point: Point) -> tuple[Column, Column]:
    return as_column(point[0]), as_column(point[1])


def is_in_range(point: Point) -> Column:
    """Check that latitude and longitude are within valid bounds. False for nulls and NaN."""
    lat, lon = _point_columns(point)
    return lat.isNotNull() & lon.isNotNull() & (F.abs(lat) <= 90) & (F.abs(lon) <= 180)


def is_valid_position(point: Point) -> Column:
    """Check that a point is in range and not (0, 0), which trackers send without a GPS fix."""
    lat, lon = _point_columns(point)
    return is_in_range(point) & ((lat != 0) | (lon != 0))


def cos_latitude(point: Point) -> Column:
    """Return cos(latitude), the length of a degree of longitude relative to one at the equator."""
    return cos(radians(point[0]))


def haversine(a: Point, b: Point, cos_lat_product: Column | None = None) -> Column:
    """Return the haversine of the central angle between two points, which increases with distance.

    When each point is compared with many others, precompute `cos_latitude` per point and pass the
    product of the two values as `cos_lat_product`.
    """
    (lat_a, lon_a), (lat_b, lon_b) = _point_columns(a), _point_columns(b)
    if cos_lat_product is None:
        cos_lat_product = cos_latitude(a) * cos_latitude(b)
    lat_term = F.pow(sin(radians(lat_b - lat_a) * 0.5), 2)
    lon_term = F.pow(sin(radians(lon_b - lon_a) * 0.5), 2)
    return lat_term + cos_lat_product * lon_term


def metres_to_haversine(metres: float) -> float:
    """Convert a distance in metres to a haversine value."""
    return math.sin(metres / (2 * EARTH_RADIUS_M)) ** 2


def haversine_to_metres(value: ColumnOrName) -> Column:
    """Convert a haversine value to metres, tolerating rounding above 1 for antipodal points."""
    value = as_column(value)
    return 2 * EARTH_RADIUS_M * nanvl(asin(sqrt(value)), lit(math.pi / 2))


def distance_m(a: Point, b: Point) -> Column:
    """Return the great-circle distance in metres, or null if any coordinate is null."""
    return haversine_to_metres(haversine(a, b))


def within_latitude(a: Point, b: Point, metres: Column | float) -> Column:
    """Prefilter on latitude without trigonometry. Every pair at most `metres` apart passes."""
    return F.abs(as_column(a[0]) - as_column(b[0])) <= metres / METRES_PER_DEGREE


def within_distance(a: Point, b: Point, metres: float) -> Column:
    """Check whether two points are at most `metres` apart."""
    return within_latitude(a, b, metres) & (
        haversine(a, b) <= metres_to_haversine(metres)
    )


def to_cartesian(point: Point) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred (x, y, z) in metres, avoiding antimeridian and pole edge cases."""
    lat, lon = (radians(column) for column in _point_columns(point))
    xy_radius = EARTH_RADIUS_M * cos(lat)
    return xy_radius * cos(lon), xy_radius * sin(lon), EARTH_RADIUS_M * sin(lat)


def heading(start: Point, end: Point) -> Column:
    """Return the bearing from `start` to a nearby `end`, in degrees clockwise from north."""
    (lat_a, lon_a), (lat_b, lon_b) = _point_columns(start), _point_columns(end)
    return pmod(
        degrees(atan2((lon_b - lon_a) * cos_latitude(start), lat_b - lat_a)), 360
    )


def bearing_difference(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the smallest angle between two bearings, from 0 to 180 degrees."""
    difference = F.abs(as_column(a) - as_column(b))
    return least(difference, 360 - difference)


class ClosestApproach(NamedTuple):
    """A segment's closest approach to a point: the fraction along the segment and the distance."""

    share: Column
    metres: Column


def closest_approach(
    centre: Point, start: Point, end: Point, cos_lat: ColumnOrName
) -> ClosestApproach:
    """Find the point on a line segment closest to `centre`, using the tangent plane at `centre`.

    `cos_lat` is the `cos_latitude` of `centre`. A zero-length segment resolves to its start point.
    """
    centre_lat, centre_lon = _point_columns(centre)

    def project_to_plane(point: Point) -> tuple[Column, Column]:
        lat, lon = _point_columns(point)
        easting = (lon - centre_lon) * METRES_PER_DEGREE * as_column(cos_lat)
        return easting, (lat - centre_lat) * METRES_PER_DEGREE

    (x, y), (end_x, end_y) = project_to_plane(start), project_to_plane(end)
    dx, dy = end_x - x, end_y - y
    unclamped_fraction = try_divide(-(x * dx + y * dy), dx * dx + dy * dy)
    fraction = least(greatest(unclamped_fraction, lit(0.0)), lit(1.0))
    return ClosestApproach(
        fraction, sqrt(F.pow(x + fraction * dx, 2) + F.pow(y + fraction * dy, 2))
    )


def within_segment_bbox(
    centre: Point, start: Point, end: Point, cos_lat: ColumnOrName, metres: float
) -> Column:
    """Prefilter by bounding box. Every segment with a `closest_approach` within `metres` passes."""
    lat, lon = _point_columns(centre)
    lat_margin = (metres + 1) / METRES_PER_DEGREE
    lon_margin = lat_margin / as_column(cos_lat)
    return lat.between(
        least(start[0], end[0]) - lat_margin, greatest(start[0], end[0]) + lat_margin
    ) & lon.between(
        least(start[1], end[1]) - lon_margin, greatest(start[1], end[1]) + lon_margin
    )


def grid_cell(point: Point, cells_per_degree: int) -> dict[str, Column]:
    """Return the `cell_y` and `cell_x` columns that locate a point on a latitude/longitude grid."""
    lat, lon = _point_columns(point)
    return {
        "cell_y": floor(lat * cells_per_degree),
        "cell_x": floor(lon * cells_per_degree),
    }


def location_label(point: Point) -> Column:
    """Format a point as `latitude,longitude` for map charts. Null if either coordinate is null."""
    lat, lon = _point_columns(point)
    return concat(lat.cast("string"), lit(","), lon.cast("string"))
