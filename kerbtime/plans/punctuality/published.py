"""Point-in-time scoring against the timetable version in effect on each date."""

import bisect
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    get,
    lead,
    least,
    lit,
    sequence,
    unix_seconds,
)

from kerbtime.functions import array_literal
from kerbtime.functions.clock import LOCAL_ZONE, local_date
from kerbtime.plans.punctuality.mart import punctuality
from kerbtime.plans.staging.schedule import locate_stop_times
from kerbtime.plans.timetables.members import (
    DOWNLOAD_ORDER,
    PUBLISHER,
    SCHEDULE_MEMBERS,
    typed_member,
)
from kerbtime.scratch import materialize
from kerbtime.sources.archives import listings, unpack_archives


def _version_index_as_of(as_of_date: Column, version_dates: list[date]) -> Column:
    """Return the index of the latest version on or before `as_of_date`, or null if none exists."""
    if not version_dates:
        return lit(None).cast("int")
    min_date = version_dates[0]
    max_date = version_dates[-1]
    days = (
        min_date + timedelta(days=offset)
        for offset in range((max_date - min_date).days + 1)
    )
    version_by_day = [bisect.bisect_right(version_dates, day) - 1 for day in days]
    offset = datediff(least(as_of_date, lit(max_date)), lit(min_date))
    return get(array_literal(version_by_day, "int"), offset)


def punctuality_as_published(
    positions: DataFrame, archives: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Build the mart from the timetable as of each date, so later changes do not alter history.

    Each date with a readable download starts a new network-wide timetable version (`edition`).
    Schedules are built per version rather than per date, in a single join.
    """
    unpacked = materialize(unpack_archives(archives, SCHEDULE_MEMBERS), "members")
    downloads = listings(unpacked).withColumn(
        "day", local_date(unix_seconds("fetched_at"), zone)
    )
    # Safe to collect: at most one row per calendar day.
    version_dates = sorted(
        row.day for row in downloads.select("day").distinct().collect()
    )

    download_window = Window.partitionBy(*PUBLISHER, "member").orderBy(*DOWNLOAD_ORDER)
    member_versions = (
        downloads.withColumn("first", _version_index_as_of(col("day"), version_dates))
        .withColumn(
            "last", lead("first", 1, len(version_dates)).over(download_window) - 1
        )
        .filter(col("first") <= col("last"))
        .select(
            "archive_id", "member", explode(sequence("first", "last")).alias("edition")
        )
    )
    records = unpacked.join(member_versions, ["archive_id", "member"])
    stops = typed_member(records, "stops")
    stop_times = typed_member(records, "stop_times")
    schedules = locate_stop_times(stops, stop_times, ["edition"])
    versioned_positions = positions.withColumn(
        "edition", _version_index_as_of(col("position_date"), version_dates)
    )
    days_per_version = (
        (version_dates[-1] - version_dates[0]).days // (len(version_dates) - 1)
        if version_dates[1:]
        else None
    )
    return punctuality(
        versioned_positions, schedules, scope=["edition"], days=days_per_version
    )
