"""Validate the loaded timetable for errors that would break the mart or silently drop rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    explode,
    lit,
    size,
    when,
)

from kerbtime.functions.clock import schedule_seconds
from kerbtime.functions.geo import STOP_COORDS, is_valid_position
from kerbtime.operators.joins import join_salted


def _violation_conditions() -> dict[str, Column]:
    """Map each rule to its violation condition. Needs columns added by `find_rule_violations`."""
    trip_id = col("trip_id")
    stop_id = col("stop_id")
    arrival = col("arrival_s")
    departure = col("departure_s")
    invalid_arrival = col("arrival_time").isNotNull() & arrival.isNull()
    invalid_departure = col("departure_time").isNotNull() & departure.isNull()
    return {
        "missing_key": trip_id.isNull()
        | stop_id.isNull()
        | col("stop_sequence").isNull(),
        "repeated_key": col("key_rows") > 1,
        "untimed": col("arrival_time").isNull(),
        "bad_time": invalid_arrival | invalid_departure,
        "leaves_early": departure < arrival,
        "runs_backward": arrival < col("latest_before"),
        "unknown_stop": stop_id.isNotNull() & col("placed").isNull(),
        "unplaced_stop": ~col("placed"),
        "unknown_trip": trip_id.isNotNull() & col("listed").isNull(),
    }


def find_rule_violations(
    stops: DataFrame, stop_times: DataFrame, trips: DataFrame
) -> DataFrame:
    """Return invalid stop times, each with a `rules` array listing the rules it violates."""
    primary_key = ["feed", "trip_id", "stop_sequence"]
    enriched = stop_times.withColumns(
        {
            f"{event}_s": schedule_seconds(f"{event}_time")
            for event in ("arrival", "departure")
        }
    )
    preceding_window = (
        Window.partitionBy("feed", "trip_id")
        .orderBy("stop_sequence")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_keys = (
        enriched.dropna(subset=primary_key)
        .groupBy(*primary_key)
        .agg(
            count("*").alias("key_rows"),
            F.min("arrival_s").alias("earliest"),
            F.max(F.max("arrival_s")).over(preceding_window).alias("latest_before"),
        )
        .filter((col("key_rows") > 1) | (col("earliest") < col("latest_before")))
    )
    known_stops = stops.groupBy("stop_id").agg(
        bool_or(is_valid_position(STOP_COORDS)).alias("placed")
    )
    known_trips = trips.select("trip_id").distinct().withColumn("listed", lit(True))
    for lookup, join_keys in [
        (flagged_keys, primary_key),
        (known_stops, ["stop_id"]),
        (known_trips, ["trip_id"]),
    ]:
        enriched = join_salted(
            enriched, lookup, join_keys, "left", counted_in=stop_times
        )
    violations = array_compact(
        array(
            *(
                when(condition, rule)
                for rule, condition in _violation_conditions().items()
            )
        )
    )
    return enriched.select(*stop_times.columns, violations.alias("rules")).filter(
        size("rules") > 0
    )


def summarise_audit(
    stop_times: DataFrame, invalid_rows: DataFrame, feeds: Sequence[str]
) -> DataFrame:
    """Count rows `checked` and `violations` for every feed and rule, including zero counts."""
    feed_rules = (
        stop_times.sparkSession.range(1)
        .select(explode(lit(list(feeds))).alias("feed"))
        .withColumn("rule", explode(lit(list(_violation_conditions()))))
    )
    row_counts = stop_times.groupBy("feed").agg(count("*").alias("checked"))
    violation_counts = (
        invalid_rows.select("feed", explode("rules").alias("rule"))
        .groupBy("feed", "rule")
        .agg(count("*").alias("violations"))
    )
    return (
        feed_rules.join(row_counts, "feed", "left")
        .join(violation_counts, ["feed", "rule"], "left")
        .fillna(0)
    )
