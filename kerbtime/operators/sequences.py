"""Ordered window operations on groups that may be too large for one task.

A plain window sorts a whole group in one task. These operators split each group into *blocks*,
such as days, process the blocks in parallel, and then reconcile the boundaries using a summary of
one or two rows per block. Block values must be non-decreasing in the sort order, and keys and
blocks must be non-null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from kerbtime.functions.clock import DAY, MINUTE, period
from kerbtime.operators.dedupe import deduplicate_grouped


def series_number(is_continuation: Column, window: WindowSpec) -> Column:
    """Number a window's series from 1, starting one wherever `is_continuation` is false or null."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(when(is_continuation, 0).otherwise(1)).over(running_window)


def with_neighbours(
    df: DataFrame, keys: Sequence[str], block_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Add `previous` and `following` structs holding the adjacent rows in the group, or null.

    `order_cols` must uniquely identify each row within a group.
    """
    other_cols = [
        name for name in df.columns if name not in {*keys, block_col, *order_cols}
    ]
    row_struct = struct(*order_cols, *other_cols)
    partitioned = df.repartition(*keys, block_col)

    cross_block_window = Window.partitionBy(*keys).orderBy(block_col)
    boundaries = partitioned.groupBy(*keys, block_col).agg(
        lag(F.max(row_struct)).over(cross_block_window).alias("_before"),
        lead(F.min(row_struct)).over(cross_block_window).alias("_after"),
    )
    block_window = Window.partitionBy(*keys, block_col).orderBy(*order_cols)
    return (
        partitioned.withColumn("_row", row_struct)
        .withColumns(
            {
                "_lag": lag("_row").over(block_window),
                "_lead": lead("_row").over(block_window),
            }
        )
        .join(boundaries, [*keys, block_col], "left")
        .select(
            *df.columns,
            coalesce("_lag", "_before").alias("previous"),
            coalesce("_lead", "_after").alias("following"),
        )
    )


def with_streak(
    df: DataFrame,
    keys: Sequence[str],
    block_col: str,
    order_cols: Sequence[str],
    flag_col: str,
) -> DataFrame:
    """Add `streak`, the count of consecutive rows ending at this one where `flag_col` is true."""
    block_window = Window.partitionBy(*keys, block_col).orderBy(*order_cols)
    streak_window = Window.partitionBy(*keys, block_col, "_breaks").orderBy(*order_cols)
    block_streaks = df.withColumn(
        "_breaks", series_number(col(flag_col), block_window)
    ).withColumn("_streak", count_if(flag_col).over(streak_window))

    cross_block_window = Window.partitionBy(*keys).orderBy(block_col)
    block_end_streak = F.sum("_tail").over(
        Window.partitionBy(*keys, "_series").orderBy(block_col)
    )
    carryover = (
        block_streaks.groupBy(*keys, block_col)
        .agg(
            (F.max("_breaks") == 0).alias("_unbroken"),
            F.max(struct("_breaks", "_streak"))["_streak"].alias("_tail"),
        )
        .withColumn("_series", series_number(col("_unbroken"), cross_block_window))
        .withColumn("_at_end", block_end_streak)
        .select(
            *keys,
            block_col,
            lag("_at_end", 1, 0).over(cross_block_window).alias("_carried"),
        )
    )
    streak_offset = when(col("_breaks") == 0, col("_carried")).otherwise(0)
    return block_streaks.join(carryover, [*keys, block_col]).select(
        *df.columns, (col("_streak") + streak_offset).alias("streak")
    )


def single_report_span(epoch_col: str) -> list[Column]:
    """Return the columns of a span that covers a single report."""
    return [
        col(epoch_col).alias("first_s"),
        col(epoch_col).alias("last_s"),
        lit(1).cast("long").alias("reports"),
    ]


def merge_spans(
    spans: DataFrame,
    key: str,
    max_gap: int,
    match_cols: Sequence[str] = (),
    output_filter: Column | None = None,
    prefer: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's consecutive time spans into maximal series (gaps and islands).

    A span covers `reports` reports from second `first_s` to `last_s`, and must not overlap another
    span with the same key. It extends the previous span if the gap is at most `max_gap` seconds
    and their `match_cols` are null-safe equal. The resulting series are themselves spans.

    `is_latest` marks each key's final series, which later reports could still extend. That series
    is always returned; the others are returned only if they satisfy `output_filter`.

    If `prefer` is given, spans with the same key and start time are deduplicated, keeping the
    first in that sort order.
    """
    output_filter = lit(True) if output_filter is None else output_filter

    def merge_within_partition(
        df: DataFrame, partition_col: str, across_blocks: bool
    ) -> DataFrame:
        window = Window.partitionBy(key, partition_col).orderBy("first_s")
        is_continuation = col("first_s") - lag("last_s").over(window) <= max_gap
        for name in match_cols:
            is_continuation &= col(name).eqNullSafe(lag(name).over(window))
        if across_blocks:
            is_continuation &= col("_block") != lag("_block").over(window)
        is_last_span = lead("first_s").over(window).isNull()
        return (
            df.withColumns({"_continues": is_continuation, "_ends_lane": is_last_span})
            .withColumn("_series", series_number(col("_continues"), window))
            .groupBy(key, partition_col, "_series", *match_cols)
            .agg(
                F.min("first_s").alias("first_s"),
                F.max("last_s").alias("last_s"),
                F.sum("reports").alias("reports"),
                bool_or("_ends_lane").alias("_ends_lane"),
            )
        )

    block_spans = spans.withColumn("_block", period("first_s", DAY))
    if prefer:
        block_spans = deduplicate_grouped(
            block_spans, [key, "_block"], ["first_s"], prefer
        )
    daily_series = merge_within_partition(block_spans, "_block", False)
    # Only a day's first and last series can cross days. A null `_lane` groups them for merging.
    is_boundary = (col("_series") == 1) | col("_ends_lane")
    candidates = daily_series.filter(is_boundary | output_filter).withColumn(
        "_lane", when(~is_boundary, col("_block"))
    )
    return (
        merge_within_partition(candidates, "_lane", True)
        .withColumn("is_latest", col("_lane").isNull() & col("_ends_lane"))
        .filter(col("is_latest") | output_filter)
        .select(key, *match_cols, "first_s", "last_s", "reports", "is_latest")
    )


def join_spans(
    df: DataFrame,
    spans: DataFrame,
    key: str,
    epoch_col: str,
    bin_seconds: int = 10 * MINUTE,
) -> DataFrame:
    """Range-join each row to its key's span that contains `epoch_col`, dropping unmatched rows.

    The join is binned by time, so a row is only compared with spans that overlap its own bin.
    """
    time_bins = explode(
        sequence(period("first_s", bin_seconds), period("last_s", bin_seconds))
    )
    return (
        df.withColumn("_slot", period(epoch_col, bin_seconds))
        .join(spans.withColumn("_slot", time_bins), ["_slot", key])
        .filter(col(epoch_col).between(col("first_s"), col("last_s")))
        .drop("_slot")
    )
