import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from kerbtime.functions import clock, geo, pings
from tests import plain
from tests.build import create_df

NAN = float("nan")


def evaluate_expression(spark, schema, rows, expression):
    return (
        create_df(spark, schema, rows)
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def evaluate_cases(spark, data_type, cases, column_func):
    values = evaluate_expression(
        spark, f"x {data_type}", [(case,) for case in cases], column_func("x")
    )
    return dict(zip(cases, values))


def test_schedule_seconds_parses_strictly_and_allows_times_past_midnight(spark):
    malformed = [
        "08:00",
        "",
        "08:75:00",
        " 08:00:00",
        "08:00:00\n",
        "100:00:00",
        "٨:00:00",
        None,
    ]
    expected = {"6:05:00": 21_900, "25:10:00": 90_600, **dict.fromkeys(malformed)}
    assert evaluate_cases(spark, "string", expected, clock.schedule_seconds) == expected


def test_schedule_text_zero_pads_each_component(spark):
    expected = {0: "00:00:00", 21_905: "06:05:05", 90_600: "25:10:00"}
    assert evaluate_cases(spark, "bigint", expected, clock.schedule_text) == expected


def test_local_datetime_uses_historical_utc_offsets(spark):
    expected = {
        0: datetime(1970, 1, 1, 7, 30),
        # This local time falls in a DST gap in the Spark session time zone.
        1_772_908_200: datetime(2026, 3, 8, 2, 30),
        None: None,
    }
    assert evaluate_cases(spark, "bigint", expected, clock.local_datetime) == expected


def test_local_date_rolls_over_at_local_midnight(spark):
    expected = {1_774_195_199: date(2026, 3, 22), 1_774_195_200: date(2026, 3, 23)}
    assert evaluate_cases(spark, "bigint", expected, clock.local_date) == expected


def test_delay_counts_minute_boundaries(spark):
    planned = datetime(2026, 3, 23, 8, 5, 50)
    rows = [
        (planned.replace(minute=m, second=s), planned)
        for m, s in [(6, 0), (5, 0), (4, 59)]
    ]
    schema = "actual timestamp_ntz, planned timestamp_ntz"
    assert evaluate_expression(
        spark, schema, rows, clock.delay_minutes("actual", "planned")
    ) == [1, 0, -1]


def test_hour_label_uses_12_hour_format(spark):
    expected = {0: "12 AM", 8: "08 AM", 12: "12 PM", 22: "10 PM"}
    assert evaluate_cases(spark, "int", expected, clock.hour_label) == expected


def test_measures_round_half_away_from_zero(spark):
    expected = {
        101.58082: Decimal("101.58082"),
        1.0000000005: Decimal("1.000000001"),
        -1.0000000005: Decimal("-1.000000001"),
        1e28: Decimal(10**28),
        1e30: None,
        math.inf: None,
        NAN: None,
    }
    expected_doubles = {key: value and float(value) for key, value in expected.items()}
    assert evaluate_cases(spark, "double", expected, pings.as_measure) == expected
    assert (
        evaluate_cases(spark, "double", expected, pings.to_nine_places)
        == expected_doubles
    )


def test_coordinate_validation(spark):
    rows = [
        (3.0, 101.0),
        (-90.0, 180.0),
        (0.0, 0.0),
        (101.0, 3.0),
        (NAN, 1.0),
        (None, 1.0),
    ]
    valid_flags = evaluate_expression(
        spark, "lat double, lon double", rows, geo.is_valid_position(("lat", "lon"))
    )
    assert valid_flags == [True, True, False, False, False, False]


def test_distance_handles_antimeridian_and_antipodal_points(spark):
    rows = [
        (3.1, 101.6, 3.11, 101.6),
        (5.0, 179.999, 5.0, -179.999),
        (2.5, 0.0, -2.5, 180.0),
    ]
    schema = "a double, b double, c double, d double"
    distance_expr = geo.distance_m("ab", "cd")
    *distances, null_distance = evaluate_expression(
        spark, schema, [*rows, (None, 1.0, 1.0, 1.0)], distance_expr
    )
    assert distances == pytest.approx(
        [plain.distance(row[:2], row[2:]) for row in rows]
    )
    assert null_distance is None


def test_closest_approach_is_clamped_to_segment(spark):
    rows = [(-0.001, 0.003), (0.001, 0.003), (-0.003, -0.001), (0.002, 0.002)]
    origin = (lit(0.0), lit(0.0))
    lat = lit(0.001)
    approach = geo.closest_approach(origin, (lat, "start"), (lat, "end"), lit(1.0))
    fractions = evaluate_expression(
        spark, "start double, end double", rows, approach.share
    )
    distances_m = evaluate_expression(
        spark, "start double, end double", rows, approach.metres
    )
    assert fractions == pytest.approx([0.25, 0, 1, 0])
    assert distances_m == pytest.approx(
        [111.195 * math.sqrt(square) for square in (1, 2, 2, 5)]
    )
