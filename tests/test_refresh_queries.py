"""Compare queries that derive their own inputs with the mart's reference SQL on those inputs."""

import itertools
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pytest

from kerbtime.statements import build_statement
from tests import plain
from tests.compare import (
    to_arrow_table,
    assert_same_rows,
    read_table,
    sql,
    run_reference_sql,
)

RUN_TIME = datetime(2026, 5, 13, 20, tzinfo=UTC)
MERGE_SQL = """
    SELECT *, false AS superseded FROM later
    UNION ALL
    SELECT *, true FROM earlier ANTI JOIN later USING (position_timestamp, trip_id, stop_id)
"""


@pytest.fixture(scope="module")
def members(rough_data):
    return plain.members(rough_data)


@pytest.fixture(scope="module")
def appended(rough_data) -> pa.Table:
    nesting_sql = """
        SELECT epoch AS timestamp,
               {tripId: trip_id, startTime: start_time, startDate: start_date, routeId: route_id}
                   AS trip,
               {latitude: latitude, longitude: longitude, bearing: bearing, speed: speed}
                   AS position,
               {id: vehicle_id, licensePlate: license_plate} AS vehicle, loaded_at
        FROM flat
    """
    rows = sql(nesting_sql, flat=run_reference_sql("daily_position_load", rough_data))
    return rows.cast(read_table(rough_data, "position_log").schema)


@pytest.fixture(scope="module")
def enlarged_log(rough_data, appended) -> pa.Table:
    return pa.concat_tables([read_table(rough_data, "position_log"), appended])


@pytest.mark.query("schedule_from_archives")
def test_schedule_from_archives(result, rough_data, members):
    timetable = plain.load_expected_timetable(rough_data, members)
    assert_same_rows(
        result, run_reference_sql("build_schedule", rough_data, **timetable)
    )


@pytest.mark.query("daily_refresh")
def test_daily_refresh(result, rough_data, members, enlarged_log):
    published_members = [row for row in members if row["fetched_at"] <= RUN_TIME]
    timetable = plain.load_expected_timetable(rough_data, published_members)
    old_mart = run_reference_sql("punctuality_mart", rough_data)
    new_mart = run_reference_sql(
        "punctuality_mart", rough_data, position_log=enlarged_log, **timetable
    )
    assert_same_rows(
        result,
        sql(MERGE_SQL, earlier=old_mart, later=new_mart).drop_columns("superseded"),
    )


@pytest.mark.query("merge_mart_runs")
def test_merge_mart_runs(result, rough_data):
    log = read_table(rough_data, "position_log")
    initial_log = sql("FROM log WHERE loaded_at < '2026-05-09'", log=log)
    old_mart = run_reference_sql(
        "punctuality_mart", rough_data, position_log=initial_log
    )
    new_mart = run_reference_sql("punctuality_mart", rough_data)
    assert_same_rows(result, sql(MERGE_SQL, earlier=old_mart, later=new_mart))
    assert True in result["superseded"].to_pylist()


@pytest.mark.query("refresh_touched_dates")
def test_refresh_touched_dates(result, rough_data, appended, enlarged_log):
    expected = sql(
        "SELECT *, coalesce(position_date IN (SELECT position_date FROM pings), false) AS rebuilt"
        " FROM mart",
        mart=run_reference_sql(
            "punctuality_mart", rough_data, position_log=enlarged_log
        ),
        pings=sql(build_statement("dated_pings"), position_log=appended),
    )
    assert_same_rows(result, expected)


@pytest.mark.query("punctuality_as_published")
def test_punctuality_as_published(result, rough_data, members):
    def get_local_fetch_date(row) -> date:
        return (row["fetched_at"] + timedelta(hours=8)).date()

    period_marts = []
    for start, end in itertools.pairwise(
        [*sorted(set(map(get_local_fetch_date, members))), date.max]
    ):
        published_members = [
            row for row in members if get_local_fetch_date(row) <= start
        ]
        timetable = plain.load_expected_timetable(rough_data, published_members)
        mart = run_reference_sql("punctuality_mart", rough_data, **timetable)
        period_sql = (
            f"FROM mart WHERE position_date >= '{start}' AND position_date < '{end}'"
        )
        period_marts.append(sql(period_sql, mart=mart))
    assert_same_rows(result, pa.concat_tables(period_marts))


@pytest.mark.query("stream_dedupe_pings")
def test_stream_dedupe_keeps_one_intact_timely_ping_per_key(result, rough_data):
    timely_pings = sql(
        "SELECT * EXCLUDE (loaded_at, preference) FROM pings WHERE trip_id IS DISTINCT FROM 'TEST'"
        " AND date_diff('second', position_timestamp, loaded_at) BETWEEN 0 AND 86999",
        pings=run_reference_sql("typed_pings", rough_data),
    )
    keys = sql(
        "SELECT DISTINCT position_timestamp, trip_id FROM timely", timely=timely_pings
    )
    assert_same_rows(result.select(["position_timestamp", "trip_id"]), keys)
    assert (
        sql(
            "FROM kept EXCEPT FROM timely",
            kept=to_arrow_table(result),
            timely=timely_pings,
        ).num_rows
        == 0
    )
