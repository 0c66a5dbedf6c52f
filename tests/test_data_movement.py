"""Tests for sort, shuffle and broadcast behaviour in high-volume pipeline steps."""

import re
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, unix_seconds

from kerbtime.catalog import get_named_queries
from kerbtime.functions.pings import as_measure
from kerbtime.jobs import refresh
from kerbtime.jobs.timetable_load import rebuild_schedule
from kerbtime.operators import joins
from kerbtime.operators.dedupe import deduplicate_grouped
from kerbtime.operators.joins import ROWS_PER_TASK_SETTING
from kerbtime.operators.proximity import join_within_distance
from kerbtime.operators.sequences import merge_spans
from kerbtime.plans.models import predictions, trip_matching
from kerbtime.plans.punctuality.mart import MART_KEY
from kerbtime.plans.quality import matches
from kerbtime.plans.staging import positions, timetable, tracks
from kerbtime.scratch import materialize
from kerbtime.sources import tables
from kerbtime.sources.landing import write_polls
from kerbtime.streaming import replay, sinks, vehicles
from tests import build
from tests.compare import to_sorted_tuples
from tests.plans import get_query_plan, find_subtrees


@pytest.mark.parametrize("calls_per_row", [1, 256])
def test_trip_matching_does_not_broadcast_exploded_visits(
    spark, monkeypatch, calls_per_row
):
    monkeypatch.setattr(trip_matching, "CALLS_PER_ROW", calls_per_row)
    stops_df = build.stops(
        spark, [("a", 3.0, 101.0), ("b", 3.01, 101.0), ("c", 3.02, 101.0)]
    )
    trips = {
        f"T{hour}": f"1 a {hour}:00:00; 2 b {hour}:05:00; 3 c {hour}:10:00"
        for hour in (8, 9)
    }
    visits_df = materialize(
        timetable.trip_visits(stops_df, build.stop_times(spark, trips)), "visits"
    )
    start = build.local_epoch("2026-05-11 09:01:00")
    log_df = build.log(
        spark, [build.ping(start + 30 * n, None, 3 + n / 1000) for n in range(21)]
    )

    inferred_df = trip_matching.infer_missing_trips(
        tracks.vehicle_fixes(log_df), visits_df, date(2026, 5, 10)
    )
    assert not any(
        "Generate" in subtree
        for subtree in find_subtrees(get_query_plan(inferred_df), "BroadcastExchange")
    )
    assert to_sorted_tuples(inferred_df, "fixes", "inferred_trip_id") == [(21, "T9")]


def get_pre_shuffle_plan(plan: str) -> str:
    return plan.split("Scan")[0].rsplit("Exchange", 1)[1]


@pytest.mark.parametrize("rows_per_task", [1, 2, 100])
def test_deduplication_keeps_same_rows_for_skewed_and_normal_groups(
    spark, settings, rows_per_task
):
    settings(ROWS_PER_TASK_SETTING, rows_per_task)
    expected = [("a", 1, 1), ("a", None, 2), ("b", 1, None), (None, 1, 3)]
    duplicates = [("a", 1, None), ("a", 1, 1), ("a", None, 5), (None, 1, 4)]
    df = build.create_df(
        spark, "owner string, key int, value int", duplicates + expected
    )
    assert (
        to_sorted_tuples(deduplicate_grouped(df, ["owner"], ["key"], ["value"]))
        == expected
    )


@pytest.mark.parametrize(
    "name",
    [
        "average_delay",
        "stop_arrivals",
        "match_quality_by_route",
        "delay_by_hour",
    ],
)
def test_log_is_not_sorted_before_shuffle(spark, small_data, name):
    assert "Sort" not in get_pre_shuffle_plan(
        get_query_plan(get_named_queries()[name](spark, small_data))
    )


def test_positions_are_clustered_by_trip_and_compressed(spark, warehouse):
    start = build.local_epoch("2026-05-04 09:00:00")
    pings = [build.ping(start + 30 * n, trip) for n in range(5) for trip in "ABA"]
    refresh.merge_positions(warehouse, build.log(spark, pings))
    (file,) = map(pq.ParquetFile, Path(warehouse.positions.path).glob("*/part-*"))
    assert "".join(file.read()["trip_id"].to_pylist()) in ("AAAAABBBBB", "BBBBBAAAAA")
    assert file.metadata.row_group(0).column(0).compression == "ZSTD"


def capture_plans(monkeypatch, method_name: str) -> list[str]:
    plans = []
    original_method = getattr(tables.Table, method_name)

    def record_plan(table, df):
        plans.append(get_query_plan(df))
        original_method(table, df)

    monkeypatch.setattr(tables.Table, method_name, record_plan)
    return plans


@pytest.mark.parametrize("limit", [0, 1])
def test_small_upsert_does_not_shuffle_existing_rows(
    spark, warehouse, settings, monkeypatch, limit
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(tables, "BROADCAST_KEYS", limit)
    table = warehouse.table("t", "key int, value int, part string", "part")
    table.overwrite(build.create_df(spark, table.schema, [(1, 0, "a"), (2, 0, "a")]))
    plans = capture_plans(monkeypatch, "_rewrite")
    updates = [(2, 1, "a"), (3, 1, "a"), (4, 1, "b"), (5, 1, None)]
    table.merge(build.create_df(spark, table.schema, updates), ["key"])
    assert ["hashpartitioning" in plan for plan in plans] == [limit == 0]
    assert to_sorted_tuples(table.read()) == [(1, 0, "a"), *updates]


def test_mart_merge_keeps_trip_hour_in_one_partition(spark, warehouse, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    timestamps = [build.utc(f"2026-05-04 09:{minute}:00") for minute in range(10, 30)]
    arrivals = [
        {"position_timestamp": timestamp, "trip_id": "T", "stop_id": "s"}
        for timestamp in timestamps
    ]
    updates_df = build.create_df(spark, warehouse.mart.schema, arrivals)
    changes_df = warehouse.mart._changes(updates_df, [], MART_KEY, ())
    assert to_sorted_tuples(
        changes_df.groupBy(spark_partition_id()).count(), "count"
    ) == [(20,)]


def test_replay_splits_into_batches_without_sorting(spark):
    seconds = ["00", "00.5", "01", "02", "03"]
    timestamps = [
        None,
        *(build.utc(f"1970-01-01 00:00:{second}") for second in seconds),
    ]
    df = build.create_df(spark, "id int, at timestamp", enumerate(timestamps))
    batches = replay._split_into_batches(df, "at", [0.0, 0.0, 2.0])
    assert [sorted(row.id for row in batch_df.collect()) for batch_df in batches] == [
        [0, 1, 2],
        [3, 4],
        [5],
    ]
    assert not any("Sort" in get_query_plan(batch_df) for batch_df in batches)


def test_span_deduplication_reuses_merge_shuffle(spark):
    reports = [(0, "b"), (0, "a"), (30, "a"), (30, "a"), (60, "b")]
    schema = "bus string, first_s bigint, last_s bigint, reports bigint, trip string"
    spans_df = build.create_df(
        spark, schema, [("V", epoch, epoch, 1, trip) for epoch, trip in reports]
    )
    merged_df = merge_spans(spans_df, "bus", 60, ["trip"], prefer=["trip"])
    assert get_query_plan(merged_df).split("Scan")[0].count("Exchange") == 2
    assert to_sorted_tuples(merged_df, "trip", "last_s", "reports") == [
        ("a", 30, 2),
        ("b", 60, 1),
    ]


def test_session_reports_are_deduplicated_without_extra_shuffle(spark):
    spans = [
        ("V", epoch, epoch, 1, trip) for epoch, trip in [(0, "a"), (0, "b"), (600, "b")]
    ]
    tracker = vehicles.SESSIONS
    sessions_df = tracker.describe(
        tracker.merge(build.create_df(spark, tracker.span_schema, spans))
    )
    shuffles = [
        line
        for line in get_query_plan(sessions_df).splitlines()
        if "hashpartitioning" in line
    ]
    assert not any("last_s" in line and "trip_id" not in line for line in shuffles)
    assert to_sorted_tuples(sessions_df, "reports", "trips") == [(2, 2)]


def test_fixes_are_sorted_by_vehicle_and_time_only_after_shuffle(spark):
    pings = [
        build.ping(epoch, vehicle=vehicle_id)
        for epoch in (60, 30, 30)
        for vehicle_id in "BA"
    ]
    fixes_df = tracks.vehicle_fixes(build.log(spark, pings))
    assert "Sort" not in get_pre_shuffle_plan(get_query_plan(fixes_df))
    actual_order = [(fix.vehicle_id, fix.epoch) for fix in fixes_df.collect()]
    assert actual_order == [("A", 30), ("A", 60), ("B", 30), ("B", 60)]


def test_spatial_join_with_larger_cells_keeps_pairs_across_boundaries(spark):
    points = [(n, 3 + n / 1000, 101 + n / 1000) for n in range(200)]
    left_df = build.create_df(spark, "a int, lat double, lon double", points)
    right_df = left_df.toDF("b", "other_lat", "other_lon")
    pairs_df = join_within_distance(
        left_df,
        left_df.columns[1:],
        right_df,
        right_df.columns[1:],
        200,
        cube_factor=24.0,
    )
    assert to_sorted_tuples(pairs_df.filter("a < b"), "a", "b") == [
        (n, n + 1) for n in range(199)
    ]


def test_polls_are_written_without_arrow_batches(spark, tmp_path):
    polls = [
        (city, build.utc("2026-05-04 09:00:00"), f"é{city}\n") for city in range(3)
    ]
    polls_df = build.create_df(
        spark, "city_id bigint, polled_at timestamp, content string", polls
    )
    landed_df = write_polls(polls_df, str(tmp_path))
    assert "Arrow" not in get_query_plan(landed_df)
    assert landed_df.count() == 3
    file_contents = sorted(
        file.read_bytes().decode() for file in tmp_path.rglob("*.json")
    )
    assert file_contents == [content for *_, content in polls]


def test_idempotent_append_joins_existing_rows_only_on_batch_retry(
    spark, warehouse, monkeypatch
):
    table = warehouse.table("t", "key int, batch bigint, part string", "part")
    plans = capture_plans(monkeypatch, "append")
    for batch_id, keys in [(0, [1]), (1, [2]), (1, [2, 3])]:
        batch_df = build.create_df(
            spark, "key int, part string", [(key, "a") for key in keys]
        )
        sinks.append_idempotent(table, batch_df, ["key"], batch_id, ["a"])
    assert ["Join" in plan for plan in plans] == [False, False, True]
    assert to_sorted_tuples(table.read(), "key", "batch") == [(1, 0), (2, 1), (3, 1)]


@pytest.mark.parametrize("limit, compared", [(2, 1), (1, 2)])
def test_merge_compares_only_pings_with_existing_keys(
    spark, warehouse, monkeypatch, limit, compared
):
    existing_pings = [build.ping(30), build.ping(60, None), build.ping(90)]
    refresh.merge_positions(warehouse, build.log(spark, existing_pings))
    change_counts = []
    original_changes = tables.Table._changes

    def record_change_count(*args):
        changes_df = original_changes(*args)
        change_counts.append(changes_df.count())
        return changes_df

    monkeypatch.setattr(tables.Table, "_changes", record_change_count)
    monkeypatch.setattr(tables, "BROADCAST_HASHES", limit)
    incoming_pings = [
        build.ping(30, vehicle="Z"),
        build.ping(60, None, vehicle="A"),
        build.ping(120),
    ]
    refresh.merge_positions(warehouse, build.log(spark, incoming_pings))
    merged_df = warehouse.positions.read().select(
        unix_seconds("position_timestamp"), "vehicle_id"
    )
    assert sorted(map(tuple, merged_df.collect())) == [
        (30, "V"),
        (60, "A"),
        (90, "V"),
        (120, "V"),
    ]
    assert change_counts == [compared]


@pytest.mark.parametrize("limit", [0, 1, 2])
def test_rescoring_selected_runs_shuffles_pings_once(
    spark, warehouse, settings, monkeypatch, limit
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(refresh, "BROADCAST_RUNS", limit)
    stops_df = build.stops(
        spark, [("a", 3.0, 101.0), ("b", 3.01, 101.0), ("c", 3.02, 101.0)]
    )
    trips = dict.fromkeys("AB", "1 a 09:00:00; 2 b 09:05:00; 3 c 09:10:00")
    rebuild_schedule(warehouse, stops_df, build.stop_times(spark, trips))
    epochs = [build.local_epoch(f"2026-05-0{day} 09:06:00") for day in (4, 5)]
    pings = [build.ping(epoch, trip, 3.010000001) for epoch in epochs for trip in trips]
    refresh.merge_positions(warehouse, build.log(spark, pings))

    run_keys = [("A", date(2026, 5, 4)), ("B", date(2026, 5, 5))]
    runs_df = build.create_df(spark, "trip_id string, position_date date", run_keys)
    scored_df = refresh.score(warehouse, [day for _, day in run_keys], runs_df)
    shuffles = find_subtrees(get_query_plan(scored_df), "Exchange hashpartitioning")
    assert sum("position_timestamp" in subtree for subtree in shuffles) == 1
    assert to_sorted_tuples(scored_df, "trip_id", "position_date") == run_keys
    arrivals = {
        (f"{row.actual_arrival_time:%T}", str(row.latitude))
        for row in scored_df.collect()
    }
    assert arrivals == {("09:06:00", "3.010000001")}


def test_positions_use_delta_and_dictionary_encoding(spark, warehouse):
    pings = [
        build.ping(30 * n, lat=3 + n / 1000, speed=n % 3 + 0.1) for n in range(100)
    ]
    refresh.merge_positions(warehouse, build.log(spark, pings))
    (file,) = map(pq.ParquetFile, Path(warehouse.positions.path).glob("*/part-*"))
    row_group = file.metadata.row_group(0)
    column_chunks = {
        name: row_group.column(n) for n, name in enumerate(file.schema.names)
    }
    assert column_chunks["speed"].has_dictionary_page
    assert "DELTA_BYTE_ARRAY" in column_chunks["latitude"].encodings
    assert set(map(float, file.read()["speed"].to_pylist())) == {0.1, 1.1, 2.1}


def test_staging_preserves_coordinate_values_and_sort_order(spark):
    values = [
        -1e20,
        -1e6,
        -999999.999999999,
        1e-9,
        3.12345678945,
        999999.9999999996,
        1e28,
        None,
    ]
    pairs = list(enumerate(zip(values, values[1:])))
    log_df = build.log(
        spark, [build.ping(n, lat=lat) for n, pair in pairs for lat in reversed(pair)]
    )
    staged_df = positions.stage_positions(log_df)
    expected_df = build.create_df(spark, "value double", zip(values[:-1])).select(
        as_measure("value")
    )
    assert (
        staged_df.orderBy("position_timestamp").select("latitude").collect()
        == expected_df.collect()
    )


def test_per_run_aggregation_reuses_arrivals_shuffle(spark, small_data):
    arrivals_df = get_named_queries()["stop_arrivals"](spark, small_data)
    plan = get_query_plan(
        arrivals_df.groupBy("trip_id", "position_date").agg(F.max("delay_seconds"))
    )
    assert plan.split("ArrowEvalPython")[0].count("Exchange") == 1


def test_trip_target_encoding_avoids_join(spark, monkeypatch):
    monkeypatch.setattr(predictions, "materialize", lambda df, _: df)
    gains = [
        ("T", date(2026, 5, day), gain) for day, gain in [(4, 2.0), (5, 7.0), (6, None)]
    ]
    examples_df = build.create_df(
        spark, "trip_id string, position_date date, gain double", gains
    )
    encoded_df = predictions._with_target_encodings(
        examples_df, col("gain"), {"usual": (["trip_id"], 1)}
    )
    assert "Join" not in get_query_plan(encoded_df)
    assert to_sorted_tuples(encoded_df, "gain", "usual") == [
        (2.0, 3.5),
        (7.0, 1.0),
        (None, 3.0),
    ]


def test_replay_batches_are_compressed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(replay, "new_folder", lambda *_: str(tmp_path))
    log_df = build.log(spark, [build.ping(n, loaded=n) for n in range(6)])
    replay.replay(log_df, "loaded_at", lambda stream: [])
    file_metadata = [pq.read_metadata(file) for file in tmp_path.rglob("part-*")]
    assert sum(metadata.num_rows for metadata in file_metadata) == 6
    assert {
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_rows
    } == {"ZSTD"}


@pytest.fixture
def log_for_seven_tasks(spark, small_data, monkeypatch) -> str:
    ping_count = spark.read.parquet(f"{small_data}/position_log.parquet").count()
    monkeypatch.setattr(joins, "ROWS_PER_TASK", ping_count // 7 + 1)
    return small_data


def tasks_of_ping_shuffles(plan: str) -> list[int]:
    ping_subplan = plan.split("ArrowEvalPython")[1].split("Scan")[0]
    return [
        int(num_partitions)
        for num_partitions in re.findall(
            r"Exchange hashpartitioning\(.*, (\d+)\),", ping_subplan
        )
    ]


@pytest.mark.parametrize(
    "rows, tasks", [(0, None), (10, None), (71, 8), (3000, 200), (9000, 450)]
)
def test_partition_estimate_bounds_rows_per_task(spark, monkeypatch, rows, tasks):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 10)
    assert joins.estimate_num_partitions(spark.range(rows)) == tasks


def test_matching_partitions_scale_with_log_size(
    spark, log_for_seven_tasks, monkeypatch
):
    scaled_df = get_named_queries()["average_delay"](spark, log_for_seven_tasks)
    monkeypatch.undo()
    baseline_df = get_named_queries()["average_delay"](spark, log_for_seven_tasks)
    assert [
        tasks_of_ping_shuffles(get_query_plan(df)) for df in (scaled_df, baseline_df)
    ] == [[7], [3]]
    assert to_sorted_tuples(scaled_df) == to_sorted_tuples(baseline_df)


def test_hourly_delay_partitions_scale_with_log_size(spark, log_for_seven_tasks):
    hourly_df = get_named_queries()["delay_by_hour"](spark, log_for_seven_tasks)
    assert tasks_of_ping_shuffles(get_query_plan(hourly_df)) == [7]


def test_dashboard_partitions_scale_with_log_size(
    spark, log_for_seven_tasks, monkeypatch
):
    plans = capture_plans(monkeypatch, "overwrite")
    get_named_queries()["filtered_dashboard"](spark, log_for_seven_tasks)
    assert list(map(tasks_of_ping_shuffles, plans)) == [[7]]


def test_match_quality_partitions_scale_with_log_size(
    spark, log_for_seven_tasks, monkeypatch
):
    monkeypatch.setattr(matches, "materialize", lambda df, _: df)
    quality_df = get_named_queries()["match_quality_by_route"](
        spark, log_for_seven_tasks
    )
    assert tasks_of_ping_shuffles(get_query_plan(quality_df)) == [7]


def test_match_quality_partitions_scale_with_mart_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 1)
    day = date(2026, 5, 4)
    planned_time = datetime(2026, 5, 4, 9)
    match_rows = [
        ("R", "a", 0.0, 1),
        ("R", "a", 0.0, 2),
        ("R", "b", 40.0, 3),
        ("R", "c", 200.0, 4),
        ("R", "d", 900.0, 5),
        (None, "a", 300.0, 6),
        (None, None, 400.0, 7),
    ]
    mart_df = build.create_df(
        spark,
        "route_id string, stop_id string, min_distance double, actual_arrival_time timestamp_ntz,"
        " planned_arrival_time timestamp_ntz, trip_id string, position_date date",
        [
            (*match, planned_time.replace(minute=delay), planned_time, "T", day)
            for *match, delay in match_rows
        ],
    )
    quality_df = matches.match_quality_by_route(mart_df)
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*), (\d+)\),", get_query_plan(quality_df)
    )
    multi_key_partition_counts = [
        int(num_partitions) for keys, num_partitions in shuffles if keys.count("#") > 1
    ]
    assert set(multi_key_partition_counts) == {7}
    for plan_above_scan in get_query_plan(quality_df).split("FileScan")[:-1]:
        assert not re.search("Aggregate|Sort", get_pre_shuffle_plan(plan_above_scan))
    assert to_sorted_tuples(quality_df) == [
        ("R", 5, 1, 3, 40.0, 900.0, 3.0, 2.0),
        (None, 2, 1, 0, 300.0, 400.0, 6.5, None),
    ]


def test_change_detection_partitions_scale_with_merge_size(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 10)
    table = warehouse.table("t", "id bigint, value int")
    table.overwrite(spark.range(40).withColumn("value", lit(0)))
    updates_df = spark.range(11, 41).withColumn("value", (col("id") == 11).cast("int"))
    changes_df = table._changes(updates_df, [], ["id"], ())
    assert changes_df.rdd.getNumPartitions() == 6
    assert to_sorted_tuples(changes_df) == [(11, 1, True), (40, 0, False)]


def test_pings_in_new_date_partition_are_written_once(spark, warehouse, monkeypatch):
    refresh.merge_positions(warehouse, build.log(spark, [build.ping(30)]))
    materialized_counts = {}
    original_materialize = tables.temporarily_materialized

    def record_materialized_count(df, label, *args):
        materialized_counts[label] = df.count()
        return original_materialize(df, label, *args)

    monkeypatch.setattr(tables, "temporarily_materialized", record_materialized_count)
    incoming_df = build.log(
        spark, [build.ping(epoch) for epoch in (60, 200_000, 200_030, -1)]
    )
    for expected_count in (1, 4):
        refresh.merge_positions(warehouse, incoming_df)
        epochs_df = warehouse.positions.read().select(
            unix_seconds("position_timestamp").alias("at")
        )
        assert [row.at for row in epochs_df.sort("at").collect()] == [
            None,
            30,
            60,
            200_000,
            200_030,
        ]
        assert materialized_counts["updates"] == expected_count


def test_clustering_partitions_scale_with_table_size(spark, warehouse, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 10)
    table = warehouse.table("t", "id bigint, part string", "part", cluster_by=["id"])
    table.overwrite(spark.range(70).withColumn("part", lit("a")))
    files = sorted(Path(table.path).glob("*/part-*"))
    ids_per_file = [pq.ParquetFile(file).read()["id"].to_pylist() for file in files]
    assert ids_per_file == [
        list(range(start, start + 10)) for start in range(0, 70, 10)
    ]
