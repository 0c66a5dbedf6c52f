"""Column expressions for pings, the GPS reports from the realtime feeds."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, rint, unix_seconds, when, xxhash64

from kerbtime.functions import ColumnOrName, as_column
from kerbtime.functions.clock import HOUR, MINUTE, period

# ID of the sentinel record written in place of pings when a poll fails.
SENTINEL_ID = "TEST"
# Each daily load looks back a day and ten minutes so that consecutive loads overlap.
LOAD_WINDOW_SECONDS = 24 * HOUR + 10 * MINUTE
MEASURE_TYPE = "decimal(38,9)"
BLOCKS_PER_HOUR = 8


def is_marker(trip_id: ColumnOrName = "trip_id") -> Column:
    """Check whether a ping is the sentinel record for a failed poll. False for a null trip ID."""
    return as_column(trip_id).eqNullSafe(SENTINEL_ID)


def age_at_load() -> Column:
    """Return the lag in seconds from `epoch` to `loaded_at`. Negative if the GPS clock is ahead."""
    return unix_seconds("loaded_at") - col("epoch")


def timestamp_rejection_reason() -> Column:
    """Return the reason to exclude a ping from event-time state, or null if it is accepted.

    A single sentinel record or future timestamp would advance the watermark past all real pings.
    """
    return (
        when(is_marker(), "marker")
        .when(col("epoch").isNull(), "undated")
        .when(age_at_load() < 0, "future")
        .when(age_at_load() >= LOAD_WINDOW_SECONDS, "late")
    )


def ping_block(epoch: ColumnOrName, key_col: str) -> Column:
    """Assign a ping to a block by its hour and the hash of `key_col`, such as the trip ID.

    Consecutive pings are similar, so co-locating them improves shuffle and file compression.
    """
    return period(epoch, HOUR) * BLOCKS_PER_HOUR + pmod(
        xxhash64(key_col), BLOCKS_PER_HOUR
    )


def position_block() -> Column:
    """Return the `ping_block` of a position, derived from its key columns."""
    return ping_block(unix_seconds("position_timestamp"), "trip_id")


def as_measure(value: ColumnOrName) -> Column:
    """Cast to a scale-9 decimal, rounding half away from zero. Null if non-finite or too large."""
    return as_column(value).try_cast(MEASURE_TYPE)


def to_billionths(value: ColumnOrName) -> Column:
    """Scale a double by 1e9 and round to the nearest integer. Exact for magnitudes below 1e6."""
    return rint(as_column(value) * 1e9)


def to_nine_places(value: ColumnOrName) -> Column:
    """Return `as_measure` as a double, which is much cheaper to sort, shuffle and compute with.

    Trackers rarely send more than six decimal places, so most values skip the decimal cast.
    """
    value = as_column(value)
    is_already_rounded = (F.abs(value) < 1e6) & (to_billionths(value) / 1e9 == value)
    return when(is_already_rounded, value).otherwise(as_measure(value).cast("double"))


def pack_measure(rounded: ColumnOrName) -> Column:
    """Encode a double with nine decimal places as an integer-valued one with trailing zero bytes.

    Scaling by 1e9 is inexact from 1e6 up, so those values use 2**30, which preserves sort order.
    """
    rounded = as_column(rounded)
    return when(F.abs(rounded) < 1e6, to_billionths(rounded)).otherwise(
        rounded * 2.0**30
    )


def unpack_measure(packed: ColumnOrName) -> Column:
    """Losslessly decode a value encoded by `pack_measure`."""
    packed = as_column(packed)
    return packed / when(F.abs(packed) < 1e15, 1e9).otherwise(2.0**30)
