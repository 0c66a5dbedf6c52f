"""Match GPS track points to the stops along a trip.

Spark groups and joins the data into one row per run, with the array columns `track` and `stops`.
Each task then compares the two arrays of a row with NumPy. There are as many point-stop pairs per
point as the trip has stops, so this avoids hashing, sorting or shuffling the pairs as rows.

Both arrays must be non-empty and hold structs whose first two fields are latitude and longitude.
"""

import functools
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    unix_date,
)
from pyspark.sql.types import ArrayType, StructType

from kerbtime.functions.clock import DAY
from kerbtime.operators.joins import ROWS_PER_TASK, repartition_by_keys

# A trip's dates are spread over this many salt buckets, and its stops are replicated to each one.
SALT_BUCKETS = 8
SALT_COLUMN = "_lane"
# Long tracks are compared with small batches of stops to limit memory use to a few megabytes.
PAIR_BATCH_SIZE = 2**16

# Takes a batch's track and stops columns and yields the matched indices into each row's arrays.
Matcher = Callable[
    [pa.ListArray, pa.ListArray], Iterator[tuple[np.ndarray, np.ndarray]]
]


def with_salt(
    points: DataFrame, date_col: str, num_buckets: int = SALT_BUCKETS
) -> DataFrame:
    """Add `SALT_COLUMN`, the salt bucket derived from each point's `date_col`."""
    return points.withColumn(SALT_COLUMN, pmod(unix_date(date_col), num_buckets))


def group_runs(
    points: DataFrame,
    track: Column,
    stops: DataFrame,
    trip_keys: Sequence[str],
    date_col: str,
    num_days: int | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Group points by `trip_keys` and `date_col`, and join each group to its trip's `stops` rows.

    `track` is the aggregate expression that builds the array of points. The join is salted by date
    to spread a busy trip across tasks, and the aggregation and join share one shuffle of the
    points. If trips are known to span few days, pass `num_days` to limit replication of the stops:
    the salt bucket count is capped at the number of tasks needed for one point per second.

    Points already salted by `with_salt` keep their salt, and are not shuffled if partitioned by
    trip and salt. Unsalted points are repartitioned across `tasks` tasks.
    """
    join_keys = [*trip_keys, SALT_COLUMN]
    num_buckets = SALT_BUCKETS
    if SALT_COLUMN not in points.columns:
        num_buckets = (
            min(math.ceil(num_days * DAY / ROWS_PER_TASK), SALT_BUCKETS)
            if num_days
            else SALT_BUCKETS
        )
        points = repartition_by_keys(
            with_salt(points, date_col, num_buckets), join_keys, tasks
        )
    tracks = points.groupBy(*join_keys, date_col).agg(track.alias("track"))
    salted_stops = stops.withColumn(
        SALT_COLUMN, explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    # Force a sort-merge join: Spark sizes an array as one element and might broadcast the tracks.
    return tracks.join(salted_stops.hint("merge"), join_keys).drop(SALT_COLUMN)


def _explode_matches(runs: DataFrame, matcher: Matcher) -> DataFrame:
    """Return one row per match, with the run's other columns and the point and stop fields.

    Matching is a column expression, so filters on the other columns can still be pushed down.
    """
    array_cols = ["track", "stops"]

    def match_batch(track: pa.Array, stops: pa.Array) -> pa.Array:
        match_indices = list(zip(*matcher(track, stops)))
        match_counts = [len(row_indices) for row_indices in match_indices[0]]
        elements = [
            lists.values.take(
                np.repeat(lists.offsets.to_numpy()[:-1], match_counts)
                + np.concatenate(indices)
            )
            for lists, indices in zip((track, stops), match_indices)
        ]
        offsets = np.append(0, np.cumsum(match_counts)).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(elements, array_cols)
        )

    match_schema = StructType()
    for name in array_cols:
        match_schema.add(name, runs.schema[name].dataType.elementType.toNullable())
    matches = inline(arrow_udf(match_batch, ArrayType(match_schema))(*array_cols))
    other_cols = runs.drop(*array_cols).columns
    return runs.select(*other_cols, matches).select(*other_cols, "track.*", "stops.*")


def _split_by_row(arrays: pa.ListArray, values: np.ndarray) -> Iterator[np.ndarray]:
    end_offsets = np.cumsum(arrays.value_lengths().to_numpy()).tolist()
    return (
        values[..., start:end] for start, end in zip([0, *end_offsets], end_offsets)
    )


def _extract_coordinates(arrays: pa.ListArray) -> Iterator[np.ndarray]:
    """Yield each row's latitudes, longitudes and latitude cosines."""
    lat, lon = (arrays.flatten().field(index).to_numpy() for index in (0, 1))
    return _split_by_row(arrays, np.stack([lat, lon, np.cos(np.radians(lat))]))


def _encode_labels(arrays: pa.ListArray) -> Iterator[np.ndarray]:
    """Dictionary-encode the third struct field, including nulls, and yield each row's codes."""
    encoded = arrays.flatten().field(2).dictionary_encode(null_encoding="encode")
    return _split_by_row(arrays, encoded.indices.to_numpy())


def _pairwise_haversines(
    track: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """For each batch of stops, yield its slice and its stop-by-point matrix of haversines."""
    (lat, lon, cos_lat), half_radians = track, np.pi / 360
    batch_size = max(1, PAIR_BATCH_SIZE // len(lat))
    for start in range(0, stops.shape[1], batch_size):
        batch = slice(start, start + batch_size)
        stop_lat, stop_lon, stop_cos_lat = stops[:, batch, None]
        sin_half_dlat = np.sin((stop_lat - lat) * half_radians)
        sin_half_dlon = np.sin((stop_lon - lon) * half_radians)
        yield batch, sin_half_dlat**2 + cos_lat * stop_cos_lat * sin_half_dlon**2


def _nearest_match_indices(
    track, groups, places, stop_ids
) -> tuple[np.ndarray, np.ndarray]:
    group_ids = set(groups.tolist())
    is_simple_case = len(group_ids) == 1 and len(set(stop_ids.tolist())) == len(
        stop_ids
    )
    if is_simple_case and len(groups) * len(stop_ids) <= PAIR_BATCH_SIZE:
        ((_, haversines),) = _pairwise_haversines(track, places)
        return (haversines == haversines.min(axis=1, keepdims=True)).nonzero()[::-1]

    group_order = groups.argsort()
    track = track[:, group_order]
    group_starts = groups[group_order].searchsorted(sorted(group_ids))
    place_to_stop = np.sort(stop_ids).searchsorted(stop_ids)
    minima = np.full((len(stop_ids), len(group_ids)), np.inf)
    for batch, haversines in _pairwise_haversines(track, places):
        np.minimum.at(
            minima,
            place_to_stop[batch],
            np.minimum.reduceat(haversines, group_starts, axis=1),
        )

    matches = []
    for batch, haversines in _pairwise_haversines(track, places):
        min_masks = (
            haversines == group_minima[:, None]
            for group_minima in minima[place_to_stop[batch]].T
        )
        matches.append(
            np.argwhere(functools.reduce(np.logical_or, min_masks)) + (batch.start, 0)
        )
    place_indices, point_indices = np.concatenate(matches).T
    first_indices = np.unique(
        point_indices * len(stop_ids) + place_to_stop[place_indices], return_index=True
    )[1]
    return group_order[point_indices[first_indices]], place_indices[first_indices]


def match_nearest(runs: DataFrame) -> DataFrame:
    """Match each stop of a run to its nearest track points, including ties.

    The third field in `stops` is the stop ID, which may appear at several locations. The third
    field in `track` assigns each point to a group. The minimum distance to each stop is computed
    per group, and a point at any of these distances matches the stop once, at the first qualifying
    location.
    """

    def find_match_indices(tracks: pa.ListArray, stops: pa.ListArray):
        inputs = (
            _extract_coordinates(tracks),
            _encode_labels(tracks),
            _extract_coordinates(stops),
            _encode_labels(stops),
        )
        return map(_nearest_match_indices, *inputs)

    return _explode_matches(runs, find_match_indices)


def _ordered_match_indices(
    track: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Match by dynamic programming, storing one row of costs and one backtracking bit per pair."""
    min_costs = np.zeros(track.shape[1])
    backtrack_masks = []
    for _, haversines in _pairwise_haversines(track, stops):
        for angles in np.arcsin(np.sqrt(np.minimum(haversines, 1))):
            costs = min_costs + angles
            min_costs = np.minimum.accumulate(costs)
            backtrack_masks.append(np.packbits(costs[1:] < min_costs[:-1]))

    point_indices = [len(min_costs) - 1]
    for packed_mask in reversed(backtrack_masks):
        new_min_indices = np.unpackbits(packed_mask, count=point_indices[-1]).nonzero()[
            0
        ]
        point_indices.append(new_min_indices[-1] + 1 if len(new_min_indices) else 0)
    return np.array(point_indices[:0:-1]), np.arange(len(backtrack_masks))


def match_in_order(runs: DataFrame) -> DataFrame:
    """Match each stop to one point, preserving track order and minimising the total distance."""
    return _explode_matches(
        runs,
        lambda tracks, stops: map(
            _ordered_match_indices,
            _extract_coordinates(tracks),
            _extract_coordinates(stops),
        ),
    )
