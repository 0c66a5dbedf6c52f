"""Per-vehicle streaming tables: latest positions, activity sessions and likely breakdowns."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    least,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from kerbtime.functions import ColumnOrName
from kerbtime.functions.clock import DAY, MINUTE, period, to_wall_date
from kerbtime.functions.geo import BUS_COORDS
from kerbtime.functions.pings import LOAD_WINDOW_SECONDS, ping_block
from kerbtime.operators.dedupe import deduplicate
from kerbtime.operators.sequences import single_report_span, join_spans, merge_spans
from kerbtime.plans.staging.positions import dated_pings
from kerbtime.plans.staging.tracks import FIX_VALUE_COLUMNS, clean_pings
from kerbtime.scratch import temporarily_materialized
from kerbtime.session import run_concurrently
from kerbtime.sources.tables import COMPRESSION, Table
from kerbtime.sources.warehouse import Warehouse
from kerbtime.streaming.ingest import filter_timely_pings
from kerbtime.streaming.sinks import BatchStateStore, for_each_batch

SESSION_GAP = 10 * MINUTE
STANDSTILL_MAX_GAP = 2 * MINUTE
MIN_STANDSTILL_SECONDS = 5 * MINUTE

_SPAN_COLUMNS = ("vehicle_id", "first_s", "last_s", "reports")
_SPAN_SCHEMA = (
    "vehicle_id string, first_s bigint, last_s bigint, reports bigint, trip_id string"
)
_RESULT_SCHEMA = "vehicle_id string, started_at timestamp, ended_at timestamp"

Transform = Callable[[DataFrame], DataFrame]


def latest_positions_table(warehouse: Warehouse) -> Table:
    """Return the output table of `track_latest_positions`, with one row per bus."""
    return warehouse.table(
        "live/latest_positions",
        "vehicle_id string, position_timestamp timestamp, trip_id string, route_id string,"
        " latitude double, longitude double, bearing double, speed double",
    )


def track_latest_positions(
    log: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert each bus's latest GPS fix. Out-of-order pings never overwrite a newer fix."""
    table = latest_positions_table(warehouse)

    def upsert_latest(batch_df: DataFrame, _: int) -> None:
        latest_first = [desc("position_timestamp"), *FIX_VALUE_COLUMNS]
        fixes = clean_pings(dated_pings(batch_df)).select(
            "vehicle_id",
            timestamp_seconds("epoch").alias("position_timestamp"),
            *FIX_VALUE_COLUMNS,
        )
        table.merge(
            deduplicate(fixes, ["vehicle_id"], latest_first),
            ["vehicle_id"],
            latest_first,
        )

    return for_each_batch(
        log, upsert_latest, warehouse.checkpoint("latest_positions"), interval
    )


def _days_between(
    table: Table, start_s: int, end_s: float = float("inf")
) -> list[date]:
    """Return the table's UTC day partitions that overlap `[start_s, end_s)` in epoch seconds."""
    day_starts = {
        day: (day - date(1970, 1, 1)) // timedelta(seconds=1) for day in table.days()
    }
    return [
        day
        for day, day_start in day_starts.items()
        if start_s - DAY < day_start < end_s
    ]


def _span_block() -> Column:
    return ping_block("first_s", "vehicle_id")


def _dedupe_spans(spans: DataFrame) -> DataFrame:
    """Deduplicate spans and sort them per bus. A timely ping is duplicated for at most a day."""
    partitioned = spans.select(_span_block().alias("block"), "*").repartition("block")
    return deduplicate(partitioned, partitioned.columns, ["first_s"]).drop("block")


@dataclass(frozen=True)
class Sessioniser:
    """Groups each bus's timely pings into sessions, from a log that arrives in load order.

    New pings are appended to a table of pending time spans. Only buses with new pings are
    recomputed, starting from the earliest session that those pings could affect. Unlike Spark's
    session windows, this also emits open sessions and spreads a skewed bus across tasks.

    The *watermark* is the midnight before the latest load's window; no earlier pings can arrive.
    State for earlier days is evicted, except for one merged span per bus that could still extend.
    """

    name: str
    max_gap: int
    min_seconds: int
    span_schema: str
    result_schema: str
    to_spans: Transform
    merge: Transform
    describe: Transform

    def table(self, warehouse: Warehouse) -> Table:
        """Return the table of sessions of at least `min_seconds`, by their current UTC end `day`."""
        return warehouse.table(
            f"live/{self.name}", f"{self.result_schema}, day date", "day"
        )

    def pending(self, warehouse: Warehouse) -> Table:
        """Return the state table of spans not yet evicted, partitioned by UTC `day`."""
        schema = f"{self.span_schema}, day date"
        return warehouse.table(
            f"state/{self.name}/pending", schema, "day", block=_span_block
        )

    def _reopened(
        self, table: Table, new_spans: DataFrame, days: list[date]
    ) -> DataFrame:
        """Return, for each bus with new spans, the epoch second `from_s` to recompute from."""
        lookback_s = self.max_gap + self.min_seconds
        buses = new_spans.groupBy("vehicle_id").agg(
            (F.min("first_s") - lookback_s).alias("from_s")
        )
        affected_start = when(
            unix_seconds("ended_at") >= col("from_s"), col("started_at")
        )
        return (
            buses.join(table.read(days), "vehicle_id", "left")
            .groupBy(col("vehicle_id").alias("bus"))
            .agg(F.min(least("from_s", unix_seconds(affected_start))).alias("from_s"))
        )

    def _publish(
        self, table: Table, new_spans: DataFrame, spans: Callable[[int], DataFrame]
    ) -> None:
        """Replace the sessions affected by `new_spans`. `spans` reads from an epoch second onward."""
        (earliest_s,) = new_spans.agg(
            F.min("first_s") - self.max_gap - self.min_seconds
        ).first()
        if earliest_s is None:
            return
        table.recover()
        days = _days_between(table, earliest_s)
        same_bus = col("vehicle_id") == col("bus")
        with temporarily_materialized(
            self._reopened(table, new_spans, days), "buses"
        ) as buses:
            candidates = spans(buses.agg(F.min("from_s")).first()[0])
            affected_spans = candidates.join(
                buses, same_bus & expr("last_s >= from_s"), "left_semi"
            )
            sessions = self.describe(self.merge(affected_spans))
            sessions = sessions.withColumn(
                "day", to_wall_date(unix_seconds("ended_at"))
            )
            if days:
                is_stale = same_bus & (unix_seconds("started_at") >= col("from_s"))
                table.replace_rows(sessions, buses, is_stale, days)
            else:
                table.append(sessions)

    def start(
        self, log: DataFrame, warehouse: Warehouse, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query that maintains the sessions table."""
        table = self.table(warehouse)
        pending = self.pending(warehouse)
        # State holds the merged spans before the watermark, plus a row with the last two watermarks.
        state_schema = f"{self.span_schema}, horizons array<bigint>"
        state_store = BatchStateStore(warehouse, self.name, state_schema)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            prev_state = state_store.before(batch_id)
            evicted_until, prev_watermark = prev_state.agg(F.max("horizons")).first()[
                0
            ] or (0, 0)
            latest_load_s = (
                batch_df.agg(F.max(unix_seconds("loaded_at"))).first()[0] or 0
            )
            watermark = max(
                prev_watermark, (latest_load_s - LOAD_WINDOW_SECONDS) // DAY * DAY
            )

            def read_spans(start_s: int, end_s: float = float("inf")) -> DataFrame:
                days = _days_between(pending, max(start_s, prev_watermark), end_s)
                compacted_spans = prev_state.filter("horizons IS NULL").drop("horizons")
                pending_spans = (
                    pending.read(days).drop("day").filter(col("last_s") >= start_s)
                )
                return compacted_spans.unionByName(pending_spans)

            def compact_state() -> None:
                is_open = col("is_latest") & (col("last_s") + self.max_gap >= watermark)
                open_spans = (
                    self.merge(read_spans(0, watermark))
                    .filter(is_open)
                    .drop("is_latest")
                )
                watermarks = (
                    lit([prev_watermark, watermark])
                    .cast("array<bigint>")
                    .alias("horizons")
                )
                watermark_df = warehouse.spark.range(1, numPartitions=1).select(
                    watermarks
                )
                state_store.save(
                    batch_id,
                    open_spans.unionByName(watermark_df, allowMissingColumns=True),
                )
                # The previous batch is committed, so partitions before its watermark can be evicted.
                for day in _days_between(pending, evicted_until, prev_watermark):
                    pending.clear(day)

            timely_spans = self.to_spans(
                filter_timely_pings(batch_df).filter(col("epoch") >= prev_watermark)
            )
            deduped_spans = _dedupe_spans(timely_spans)
            with temporarily_materialized(
                deduped_spans, "spans", COMPRESSION
            ) as new_spans:
                merge_keys = ["first_s", *new_spans.drop("first_s").columns]
                pending.merge(
                    new_spans.withColumn("day", to_wall_date("first_s")), merge_keys
                )
                run_concurrently(
                    warehouse.spark,
                    compact_state,
                    lambda: self._publish(table, new_spans, read_spans),
                )

        return for_each_batch(
            log, process_batch, warehouse.checkpoint(self.name), interval
        )


def _span_bound_columns() -> list[ColumnOrName]:
    started_at = timestamp_seconds("first_s")
    ended_at = timestamp_seconds("last_s")
    return ["vehicle_id", started_at.alias("started_at"), ended_at.alias("ended_at")]


def _pings_to_report_spans(pings: DataFrame) -> DataFrame:
    return pings.dropna(subset="vehicle_id").select(
        "vehicle_id", *single_report_span("epoch"), "trip_id"
    )


def _merge_sessions(spans: DataFrame) -> DataFrame:
    """Merge spans into sessions. Like an input span, a session has one row per trip."""
    sessions = merge_spans(
        spans.select(*_SPAN_COLUMNS), "vehicle_id", SESSION_GAP, prefer=["last_s"]
    )
    # A time bucket as long as the gap cannot overlap two sessions, so one row per bucket is enough.
    trip_observations = (
        spans.groupBy("vehicle_id", "trip_id", period("first_s", SESSION_GAP))
        .agg(F.min("first_s").alias("seen_s"))
        .select("vehicle_id", "trip_id", "seen_s")
    )
    session_trips = join_spans(
        trip_observations, sessions.hint("merge"), "vehicle_id", "seen_s"
    )
    return session_trips.drop("seen_s").distinct()


def _summarise_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy(*_span_bound_columns(), "reports").agg(
        count("trip_id").alias("trips")
    )


def _pings_to_fix_spans(pings: DataFrame) -> DataFrame:
    fixes = clean_pings(pings)
    return fixes.select(
        "vehicle_id", *single_report_span("epoch"), "trip_id", "route_id", *BUS_COORDS
    )


def _is_standstill() -> Column:
    meets_min_duration = col("last_s") - col("first_s") >= MIN_STANDSTILL_SECONDS
    return meets_min_duration & col("trip_id").isNotNull()


def _merge_stationary_spans(spans: DataFrame) -> DataFrame:
    match_cols = ["trip_id", *BUS_COORDS]
    tiebreak_cols = ["trip_id", "route_id", *BUS_COORDS]
    return merge_spans(
        spans,
        "vehicle_id",
        STANDSTILL_MAX_GAP,
        match_cols,
        _is_standstill(),
        tiebreak_cols,
    )


def _summarise_standstills(halts: DataFrame) -> DataFrame:
    fix_count = col("reports").alias("fixes")
    return halts.filter(_is_standstill()).select(
        *_span_bound_columns(), "trip_id", *BUS_COORDS, fix_count
    )


# Activity sessions: a bus's reports, split at every gap of more than ten minutes.
SESSIONS = Sessioniser(
    name="vehicle_sessions",
    max_gap=SESSION_GAP,
    min_seconds=0,
    span_schema=_SPAN_SCHEMA,
    result_schema=f"{_RESULT_SCHEMA}, reports bigint, trips bigint",
    to_spans=_pings_to_report_spans,
    merge=_merge_sessions,
    describe=_summarise_sessions,
)

# Likely breakdowns: a bus on a trip that keeps sending new GPS fixes with identical coordinates.
STANDSTILLS = Sessioniser(
    name="standstills",
    max_gap=STANDSTILL_MAX_GAP,
    min_seconds=MIN_STANDSTILL_SECONDS,
    span_schema=f"{_SPAN_SCHEMA}, route_id string, latitude double, longitude double",
    result_schema=(
        f"{_RESULT_SCHEMA}, trip_id string, latitude double, longitude double, fixes bigint"
    ),
    to_spans=_pings_to_fix_spans,
    merge=_merge_stationary_spans,
    describe=_summarise_standstills,
)
