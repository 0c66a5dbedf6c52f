"""Builders for small test inputs. All buses, stops, payloads and faults are synthetic."""

import io
import json
import struct
import zipfile
from collections.abc import Iterable
from datetime import UTC, datetime
from zoneinfo import ZoneInfo

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbtime.functions.clock import LOCAL_ZONE
from kerbtime.sources import schemas


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def local_epoch(text: str) -> int:
    return int(
        datetime.fromisoformat(text).replace(tzinfo=ZoneInfo(LOCAL_ZONE)).timestamp()
    )


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Omitted trailing values and keys become null."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def ping(
    epoch: int | None,
    trip: str | None = "T",
    lat: float | None = 3.0,
    lon: float | None = 101.0,
    route: str | None = "R",
    vehicle: str | None = "V",
    loaded: int = 2_000_000_000,
    **position: float,
) -> dict:
    return {
        "timestamp": epoch,
        "trip": {"tripId": trip, "routeId": route},
        "position": {"latitude": lat, "longitude": lon, **position},
        "vehicle": {"id": vehicle},
        "loaded_at": datetime.fromtimestamp(loaded, UTC),
    }


def log(spark: SparkSession, pings: Iterable[dict]) -> DataFrame:
    return create_df(spark, schemas.POSITION_LOG_SCHEMA, pings)


def stops(spark: SparkSession, locations: Iterable[tuple]) -> DataFrame:
    """Build stops for the main feed from (id, latitude, longitude) tuples."""
    schema = "stop_id string, stop_lat double, stop_lon double, feed string, stop_name string"
    return create_df(spark, schema, [(*location, "main") for location in locations])


def stop_times(spark: SparkSession, trips: dict[str, str]) -> DataFrame:
    """Build stop times from strings like '1 a 08:00:00; 2 b 08:05:00'. Departure equals arrival."""
    schema = (
        "trip_id string, stop_sequence bigint, stop_id string, arrival_time string,"
        " departure_time string, feed string, stop_headsign string"
    )
    rows = [
        (trip, int(sequence), stop, time, time, "main")
        for trip, visits in trips.items()
        for sequence, stop, time in map(str.split, visits.split(";"))
    ]
    return create_df(spark, schema, rows)


def make_landed_file(
    modified_at: str, lines: Iterable[dict | str], prefix: str = "realtime_poll_json"
):
    """Build a `landed_files` row whose poll time equals its modification time."""
    json_lines = (
        line if isinstance(line, str) else json.dumps(line, default=str)
        for line in lines
    )
    return (
        f"{prefix}/1/{modified_at}.json",
        1,
        utc(modified_at),
        utc(modified_at),
        "\n".join(json_lines),
    )


def make_zip(**members: str | bytes) -> bytes:
    """Build an uncompressed ZIP archive with one `.txt` member per keyword argument."""
    payload = io.BytesIO()
    with zipfile.ZipFile(payload, "w") as archive:
        for name, content in members.items():
            archive.writestr(f"{name}.txt", content)
    return payload.getvalue()


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )


def encode_message(*fields: tuple[int, int | float | str | bytes]) -> bytes:
    """Encode (field number, value) pairs in protobuf wire format. Bytes are nested messages."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number * 8) + _encode_varint(value)
        elif isinstance(value, float):
            encoded += _encode_varint(field_number * 8 + 5) + struct.pack("<f", value)
        else:
            content = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number * 8 + 2)
                + _encode_varint(len(content))
                + content
            )
    return encoded


def entity(
    epoch: int, vehicle: str, trip: str = "T", lat: float = 3.0, lon: float = 101.0
):
    """Build a feed snapshot's entity field for one vehicle position."""
    position = encode_message(
        (1, encode_message((1, trip), (5, "R"))),
        (2, encode_message((1, lat), (2, lon))),
        (5, epoch),
        (8, encode_message((1, vehicle))),
    )
    return 2, encode_message((1, vehicle), (4, position))
