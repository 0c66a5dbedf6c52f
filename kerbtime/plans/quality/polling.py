"""Data quality checks for polled feed snapshots and landed files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    col,
    count,
    count_distinct,
    unix_micros,
    unix_seconds,
)

from kerbtime.functions.clock import DAY, HOUR, MICROS, period
from kerbtime.functions.pings import SENTINEL_ID, is_marker
from kerbtime.operators.ranks import (
    MEDIAN,
    quantile,
    build_ranked_histogram,
    count_rows_where,
)
from kerbtime.operators.sequences import join_spans, with_neighbours
from kerbtime.plans.staging.positions import dated_pings
from kerbtime.scratch import materialize
from kerbtime.sources.landing import (
    filter_valid_lines,
    parse_landed_pings,
    parse_lines,
    filter_poll_files,
    split_lines,
)

POLL_INTERVAL_SECONDS = 30


def snapshot_vehicle_ids() -> Column:
    """Return the distinct vehicle IDs in a decoded snapshot."""
    return array_distinct(array_compact("pings.vehicle.id"))


def vehicles_per_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the status, entity count and distinct vehicle count of each decoded snapshot."""
    return snapshots.select(
        "snapshot_id",
        "city_id",
        "feed",
        "polled_at",
        "status",
        array_size("pings").cast("bigint").alias("entities"),
        array_size(snapshot_vehicle_ids()).cast("bigint").alias("vehicles"),
        "header_epoch",
    )


def _count_poll_outcomes(files: DataFrame) -> DataFrame:
    """Count total and failed files (those with a sentinel record) per city and poll time."""
    files = filter_poll_files(files)
    # Only parse text containing the sentinel ID or a Unicode escape that could encode it.
    sentinel_pattern = rf"{SENTINEL_ID}|\\u"
    candidate_lines = split_lines(files.filter(col("content").rlike(sentinel_pattern)))
    failure_counts = (
        filter_valid_lines(
            parse_lines(candidate_lines.filter(col("line").rlike(sentinel_pattern)))
        )
        .filter(is_marker("trip.tripId"))
        .groupBy("city_id", "polled_at")
        .agg(count_distinct("object_name").alias("failed"))
    )
    file_counts = files.groupBy("city_id", "polled_at").agg(count("*").alias("files"))
    return file_counts.join(failure_counts, ["city_id", "polled_at"], "left").fillna(
        {"failed": 0}
    )


def poll_outages(
    files: DataFrame, poll_interval_seconds: int = POLL_INTERVAL_SECONDS
) -> DataFrame:
    """Find gaps between each city's successful polls and count the failed polls in each gap."""
    polls = materialize(_count_poll_outcomes(files), "polls").withColumn(
        "second", unix_seconds("polled_at")
    )
    successful_polls = polls.filter(col("failed") < col("files")).select(
        "city_id", "polled_at", period("second", DAY).alias("day")
    )
    gap_micros = unix_micros("next_good") - unix_micros("last_good")
    outages = (
        with_neighbours(successful_polls, ["city_id"], "day", ["polled_at"])
        .select(
            "city_id",
            col("previous.polled_at").alias("last_good"),
            col("polled_at").alias("next_good"),
        )
        .filter(gap_micros > poll_interval_seconds * MICROS)
        .withColumn("gap_seconds", period(gap_micros, MICROS))
    )
    outage_intervals = outages.withColumns(
        {"first_s": unix_seconds("last_good"), "last_s": unix_seconds("next_good")}
    )
    failure_counts = (
        join_spans(
            polls.filter(col("failed") > 0), outage_intervals, "city_id", "second", HOUR
        )
        .filter("polled_at > last_good AND polled_at < next_good")
        .groupBy("city_id", "last_good")
        .agg(F.sum("failed").alias("failed_polls"))
    )
    return outages.join(failure_counts, ["city_id", "last_good"], "left").fillna(
        {"failed_polls": 0}
    )


def stale_reports_by_vehicle(files: DataFrame, max_age_seconds: int = 90) -> DataFrame:
    """Summarise report age at poll time per vehicle to detect lagging or frozen trackers."""
    vehicle_keys = ("city_id", "vehicle_id")
    age = col("age")
    reports = materialize(
        dated_pings(parse_landed_pings(files))
        .filter(~is_marker())
        .select(
            *vehicle_keys,
            "epoch",
            (unix_seconds("polled_at") - col("epoch")).alias("age"),
        )
        .dropna(),
        "reports",
    )
    report_counts = reports.groupBy(*vehicle_keys).agg(
        count("*").alias("reports"),
        (count("*") - count_distinct("epoch")).alias("repeats"),
    )
    age_stats = (
        build_ranked_histogram(reports, vehicle_keys, "age", bucket=period(age, DAY))
        .groupBy(*vehicle_keys)
        .agg(
            count_rows_where(age < 0).alias("ahead"),
            count_rows_where(age > max_age_seconds).alias("stale"),
            quantile("age", MEDIAN).alias("median_age"),
        )
    )
    return report_counts.join(age_stats, list(vehicle_keys))
