"""Tests for decoding snapshots, JSON lines and archives. The corrupt inputs are synthetic."""

import pytest

from kerbtime.plans.staging.positions import flatten_positions
from kerbtime.sources import landing, schemas
from kerbtime.sources.snapshots import decode_snapshots, explode_snapshot_pings
from tests.build import entity, create_df, encode_message
from tests.compare import to_sorted_tuples

VALID_LINES = {
    "{}": None,
    '{"timestamp": "12"}': 12,
    ' {"timestamp": -12, "unknown": [1, {"a": 2}]} ': -12,
    '{"timestamp": null, "trip": {"tripId": null}, "position": {"speed": 3}}': None,
}
MALFORMED_LINES = [
    "plain text",
    '{"trip": {"tripId": "cut',
    "{} and more",
    "{},{}",
    "{}]",
    '{"timestamp":1}],"x":[1',
    '{"timestamp":2}],"whole":true} junk',
    '{"timestamp":3},{}]} junk',
    "[{}]",
    "null",
    "{'timestamp': 1}",
    '{"timestamp": 1.5}',
    '{"timestamp": "soon"}',
    '{"timestamp": 9223372036854775808}',
    '{"trip": "T"}',
    '{"trip": {"tripId": 7}}',
    '{"position": {"speed": "3.5"}}',
    '{"position": {"speed": NaN}}',
]


def create_payloads_df(spark, *payloads):
    return create_df(spark, "id int, payload binary", enumerate(payloads))


def test_invalid_snapshot_does_not_affect_other_rows(spark):
    valid_payload = encode_message(
        (1, encode_message((3, 99))), entity(5, "bus"), (77, "an unknown field")
    )
    decoded_df = decode_snapshots(
        create_payloads_df(
            spark, valid_payload, valid_payload[:-20], b"<html>", None, b""
        )
    )
    assert to_sorted_tuples(
        decoded_df.selectExpr("id", "status", "header_epoch", "array_size(pings) n")
    ) == [
        (0, "ok", 99, 1),
        (1, "corrupt", None, None),
        (2, "corrupt", None, None),
        (3, "missing", None, None),
        (4, "ok", None, 0),
    ]


def test_each_entity_yields_a_ping_without_float_widening_artifacts(spark):
    bus = entity(0, "büs", lat=3.206444, lon=101.58082)
    no_position = (2, encode_message((1, "e")))
    pings_df = explode_snapshot_pings(
        decode_snapshots(
            create_payloads_df(spark, encode_message(bus, bus, no_position))
        )
    )
    columns = ("epoch", "vehicle_id", "latitude", "longitude", "speed")
    assert to_sorted_tuples(flatten_positions(pings_df), *columns) == [
        *[(0, "büs", 3.206444, 101.58082, None)] * 2,
        (None,) * 5,
    ]


def test_only_complete_json_objects_matching_schema_are_valid(spark):
    rows = [(line, line) for line in [*VALID_LINES, *MALFORMED_LINES]]
    parsed_df = landing.parse_lines(create_df(spark, "text string, line string", rows))
    assert (
        dict(
            to_sorted_tuples(landing.filter_valid_lines(parsed_df), "text", "timestamp")
        )
        == VALID_LINES
    )
    assert to_sorted_tuples(parsed_df.select("bad_line").dropna()) == sorted(
        zip(MALFORMED_LINES)
    )


def test_skipping_blank_lines_preserves_line_numbers(spark):
    files_df = create_df(spark, "content string", [("a\r\n\r\n \t\nb\n",), ("",)])
    assert to_sorted_tuples(landing.split_lines(files_df)) == [(1, "a"), (4, "b")]


def test_fields_can_be_added_but_not_changed():
    extended_fields = schemas.with_fields(
        schemas.PING_FIELDS, {"position": {"odometer": "double"}}
    )
    assert list(extended_fields["position"]) == [
        *schemas.PING_FIELDS["position"],
        "odometer",
    ]
    with pytest.raises(ValueError, match="speed"):
        schemas.with_fields(schemas.PING_FIELDS, {"position": {"speed": "string"}})
