"""Check that sketch and sample estimates are within their error bounds of the exact results."""

import statistics

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from kerbtime.plans.fleet import traffic, usage
from kerbtime.plans.reports import estimates
from tests.compare import to_sorted_tuples, assert_same_rows, sql, run_reference_sql
from tests.plain import group_rows


@pytest.mark.query("approx_delay_quantiles")
def test_delay_quantile_rank_error_is_within_half_a_percent(result, rough_data):
    mart = run_reference_sql("punctuality_mart", rough_data).to_pylist()
    groups = {
        ("route", route): rows
        for (route,), rows in group_rows(mart, "route_id").items()
    }
    groups["all", None] = mart
    assert result.num_rows == len(groups)
    for row in result.to_pylist():
        rows = groups[row["scope"], row["route_id"]]
        deltas = (
            arrival["actual_arrival_time"] - arrival["planned_arrival_time"]
            for arrival in rows
        )
        delays = [delta.total_seconds() for delta in deltas]
        assert row["arrivals"] == len(delays)
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert row[column] in delays
            assert np.less(delays, row[column]).mean() <= quantile + 0.005
            assert np.less_equal(delays, row[column]).mean() >= quantile - 0.005


@pytest.mark.query("approx_active_fleet")
def test_active_fleet_estimate_is_within_five_percent(result, rough_data):
    exact_counts = sql(
        """
        SELECT period, start, count(*), count(DISTINCT vehicle_id), count(DISTINCT trip_id)
        FROM (SELECT *, unnest(['day', 'week', 'all']) AS period,
                     unnest([position_date, date_trunc('week', position_date)::DATE, first])
                         AS start
              FROM (SELECT *, min(position_date) OVER () AS first
                    FROM pings WHERE epoch IS NOT NULL AND NOT is_marker))
        GROUP BY ALL
        """,
        pings=run_reference_sql("dated_pings", rough_data),
    )
    for estimate, expected in zip(
        to_sorted_tuples(result), to_sorted_tuples(exact_counts), strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05)


def test_sketch_size_is_bounded_for_large_fleet(spark):
    pings_df = spark.range(600_000).selectExpr(
        "1778000000 + id % 3 * 86400 AS epoch",
        "string(id % 250000) AS vehicle_id",
        "'' AS trip_id",
    )
    sketches_df = usage.build_daily_fleet_sketches(pings_df)
    assert all(len(row.vehicles) < 17_000 for row in sketches_df.collect())
    overall = usage.estimate_active_fleet(sketches_df).filter("period = 'all'").first()
    assert (overall.vehicles, overall.trips) == (pytest.approx(250_000, rel=0.05), 1)


@pytest.mark.query("approx_halt_cells")
def test_halt_cells_include_frequent_cells_and_exclude_rare_cells(result, rough_data):
    exact_counts = sql(
        """
        SELECT route_id, floor(latitude * 1024)::BIGINT AS y, floor(longitude * 1024)::BIGINT AS x,
               count(*) AS halts, (sum(count(*)) OVER (PARTITION BY route_id))::BIGINT AS total
        FROM pings
        WHERE NOT is_marker AND route_id IS NOT NULL AND speed = 0 AND abs(latitude) <= 90
          AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
        GROUP BY route_id, y, x
        """,
        pings=run_reference_sql("dated_pings", rough_data),
    )
    exact_by_cell = {row[:3]: row[3:] for row in to_sorted_tuples(exact_counts)}
    estimates_by_cell = {row[:3]: row[3:] for row in to_sorted_tuples(result)}
    assert estimates_by_cell.keys() >= {
        cell for cell, (halts, total) in exact_by_cell.items() if halts >= 0.05 * total
    }
    for cell, (estimate, route_halts) in estimates_by_cell.items():
        halts, total = exact_by_cell[cell]
        assert route_halts == total and halts >= 0.04 * total
        assert abs(estimate - halts) <= 0.01 * total


def test_finds_frequent_cell_when_cardinality_exceeds_sketch_capacity(spark):
    is_rare_cell = col("id") % 16 != 0
    pings_df = spark.range(80_000).select(
        lit("R").alias("route_id"),
        lit("T").alias("trip_id"),
        lit(0.0).alias("speed"),
        when(is_rare_cell, col("id") / 1024).otherwise(-33.5).alias("latitude"),
        lit(-70.0001).alias("longitude"),
    )
    assert to_sorted_tuples(traffic.find_frequent_halt_cells(pings_df)) == [
        ("R", -34_304, -71_681, pytest.approx(5_000, abs=800), 80_000)
    ]


@pytest.mark.query("sampled_route_delay")
def test_samples_match_source_runs_and_are_independent_of_row_order(
    spark, result, rough_data
):
    arrivals = run_reference_sql("stop_arrivals", rough_data)
    arrivals_by_route = group_rows(
        (row for row in arrivals.to_pylist() if row["route_id"]), "route_id"
    )
    samples_by_route = group_rows(result.to_pylist(), "route_id")
    assert samples_by_route.keys() == arrivals_by_route.keys()
    for route, sample_rows in samples_by_route.items():
        runs = group_rows(arrivals_by_route[route], "trip_id", "position_date")
        mean_delays = {
            run: np.mean([r["delay_seconds"] for r in rows])
            for run, rows in runs.items()
        }
        sampled_delays = {
            (row["trip_id"], row["position_date"]): row["run_delay"]
            for row in sample_rows
        }
        assert len(sample_rows) == len(sampled_delays) == min(20, len(runs))
        assert sampled_delays == pytest.approx(
            {run: mean_delays[run] for run in sampled_delays}
        )
        assert sample_rows[0]["route_runs"] == len(runs)
        assert sample_rows[0]["estimate"] == pytest.approx(
            statistics.mean(sampled_delays.values())
        )
        error = abs(sample_rows[0]["estimate"] - statistics.mean(mean_delays.values()))
        assert error <= statistics.pstdev(mean_delays.values()) + 1e-9

    arrivals_df = spark.createDataFrame(arrivals)
    assert_same_rows(estimates.sampled_route_delay(arrivals_df.repartition(5)), result)
