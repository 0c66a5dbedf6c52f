"""Column expressions for Unix timestamps, local wall-clock times and GTFS schedule times.

An *epoch* is the number of seconds since 1970 UTC. *Wall seconds* are seconds since 1970-01-01
00:00 local time, which reduces date and delay calculations to integer arithmetic. None of these
expressions depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    format_string,
    from_utc_timestamp,
    lpad,
    pmod,
    substring,
    substring_index,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
)

from kerbtime.functions import ColumnOrName, as_column

LOCAL_ZONE = "Asia/Kuala_Lumpur"
MAX_EPOCH = 4_000_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS = 1_000_000


def valid_epoch(epoch: ColumnOrName) -> Column:
    """Return the epoch if it is between 0 and `MAX_EPOCH`, otherwise null."""
    epoch = as_column(epoch)
    return when(epoch.between(0, MAX_EPOCH), epoch)


def period(seconds: ColumnOrName, period_seconds: int) -> Column:
    """Return the time bucket index: `seconds` divided by `period_seconds`, rounded down."""
    return floor(as_column(seconds) / period_seconds)


def local_seconds(epoch: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Convert an epoch to wall seconds."""
    return unix_seconds(from_utc_timestamp(timestamp_seconds(epoch), zone))


def local_datetime(epoch: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Convert an epoch to a local timestamp without time zone."""
    return to_wall_clock(local_seconds(epoch, zone))


def local_date(epoch: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Convert an epoch to a local calendar date."""
    return to_wall_date(local_seconds(epoch, zone))


def _wall_clock_epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def to_wall_clock(seconds: ColumnOrName) -> Column:
    """Convert wall seconds to a timestamp without time zone."""
    return _wall_clock_epoch() + expr("INTERVAL 1 SECOND") * as_column(seconds)


def to_wall_seconds(wall_time: ColumnOrName) -> Column:
    """Convert a timestamp without time zone to wall seconds."""
    return (as_column(wall_time) - _wall_clock_epoch()).cast("long")


def to_wall_date(seconds: ColumnOrName) -> Column:
    """Convert wall seconds to a date."""
    return date_from_unix_date(period(seconds, DAY).cast("int"))


def midnight_seconds(date: ColumnOrName) -> Column:
    """Return the start of a date in wall seconds."""
    return unix_date(date).cast("long") * DAY


def hour_of_day(seconds: ColumnOrName) -> Column:
    """Extract the hour (0 to 23) from wall seconds or a schedule time."""
    return pmod(period(seconds, HOUR), 24).cast("int")


def schedule_seconds(text: ColumnOrName) -> Column:
    """Parse a GTFS time (`[H]H:MM:SS`, hours may exceed 23) into seconds, or null if malformed."""
    text = as_column(text)
    hours = substring_index(text, ":", 1).try_cast("long")
    minutes = substring(text, -5, 2).try_cast("long")
    seconds = substring(text, -2, 2).try_cast("long")
    is_well_formed = text.rlike(r"\A[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]\z")
    return when(is_well_formed, hours * HOUR + minutes * MINUTE + seconds)


def schedule_text(seconds: ColumnOrName) -> Column:
    """Format seconds since midnight as a GTFS time (`HH:MM:SS`)."""
    seconds = as_column(seconds)
    parts = period(seconds, HOUR), period(seconds % HOUR, MINUTE), seconds % MINUTE
    return format_string("%02d:%02d:%02d", *parts)


def seconds_of_day(seconds: ColumnOrName) -> Column:
    """Wrap a schedule time past midnight to its time of day, e.g. 25:10 becomes 01:10."""
    seconds = as_column(seconds)
    return when(seconds >= DAY, seconds - DAY).otherwise(seconds)


def planned_datetime(date: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Return the wall-clock timestamp `seconds` after the start of `date`."""
    return to_wall_clock(midnight_seconds(date) + as_column(seconds))


def service_date(seconds: ColumnOrName, trip_start: ColumnOrName) -> Column:
    """Return the service date whose scheduled `trip_start` is closest to the given wall seconds."""
    return to_wall_date(as_column(seconds) + DAY // 2 - as_column(trip_start))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference in seconds between two wall-clock timestamps."""
    return (as_column(end) - as_column(start)).cast("long")


def delay_minutes(
    actual: ColumnOrName = "actual_arrival_time",
    planned: ColumnOrName = "planned_arrival_time",
) -> Column:
    """Count minute boundaries from planned to actual time, e.g. 08:05:50 to 08:06:00 is 1."""
    return period(to_wall_seconds(actual), MINUTE) - period(
        to_wall_seconds(planned), MINUTE
    )


def hour_label(hour: ColumnOrName) -> Column:
    """Format an hour of the day as a 12-hour label, such as `08 AM` or `12 PM`."""
    hour = as_column(hour)
    hour_12 = lpad(((hour + 11) % 12 + 1).cast("string"), 2, "0")
    return concat(hour_12, when(hour < 12, " AM").otherwise(" PM"))
