"""Simple, unoptimised Python reference implementations of logic that SQL cannot express."""

import csv
import io
import math
import struct
import zipfile
from collections import defaultdict
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from tests.compare import read_table


def distance(a: tuple[float, float], b: tuple[float, float]) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a), map(math.radians, b)
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6371008.8
        * math.asin(min(1, math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term)))
    )


def group_rows(rows: Iterable[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def components(
    nodes: Iterable, is_adjacent: Callable[[object, object], bool]
) -> set[frozenset]:
    groups: set[frozenset] = set()
    for node in nodes:
        adjacent_groups = {
            group
            for group in groups
            if any(is_adjacent(node, other) for other in group)
        }
        groups = groups - adjacent_groups | {frozenset({node}).union(*adjacent_groups)}
    return groups


def _parse_wire_fields(message: bytes) -> dict[int, list]:
    stream = io.BytesIO(message)
    fields = defaultdict(list)

    def read_bytes(count: int) -> bytes:
        if count > len(message) - stream.tell():
            raise ValueError("cut off")
        return stream.read(count)

    def read_varint() -> int:
        byte = read_bytes(1)[0]
        return byte if byte < 128 else byte - 128 + 128 * read_varint()

    readers = {
        0: read_varint,
        1: lambda: read_bytes(8),
        2: lambda: read_bytes(read_varint()),
        5: lambda: read_bytes(4),
    }
    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type not in readers:
            raise ValueError("no message")
        fields[field_number].append(readers[wire_type]())
    return fields


def _get_wire_field(message: bytes | None, *path: int):
    for field_number in path:
        message = (
            None
            if message is None
            else _parse_wire_fields(message).get(field_number, [None])[-1]
        )
    return message


def _decode_flat_ping(entity: bytes) -> dict:
    def get_string(*path: int) -> str | None:
        value = _get_wire_field(entity, 4, *path)
        return None if value is None else value.decode()

    def get_position_float(field_number: int) -> float | None:
        value = _get_wire_field(entity, 4, 2, field_number)
        return (
            None
            if value is None
            else float(str(np.float32(struct.unpack("<f", value)[0])))
        )

    return {
        "epoch": _get_wire_field(entity, 4, 5),
        "trip_id": get_string(1, 1),
        "start_time": get_string(1, 2),
        "start_date": get_string(1, 3),
        "route_id": get_string(1, 5),
        "latitude": get_position_float(1),
        "longitude": get_position_float(2),
        "bearing": get_position_float(3),
        "speed": get_position_float(5),
        "vehicle_id": get_string(8, 1),
        "license_plate": get_string(8, 3),
    }


def snapshots(data_dir: str) -> list[dict]:
    """Return snapshots with their `status`, plus `header_epoch` and flattened `pings` if 'ok'."""
    rows = read_table(data_dir, "feed_snapshots").to_pylist()
    for row in rows:
        payload = row.pop("payload")
        row.update(status="missing", header_epoch=None, pings=[])
        if payload is not None:
            try:
                pings = [
                    _decode_flat_ping(entity)
                    for entity in _parse_wire_fields(payload)[2]
                ]
                row.update(
                    status="ok",
                    header_epoch=_get_wire_field(payload, 1, 3),
                    pings=pings,
                )
            except ValueError:
                row.update(status="corrupt")
    return rows


def members(data_dir: str) -> list[dict]:
    """Return each member of the readable archives, oldest first, with `header` and `records`."""
    archive_members = []
    for row in (
        read_table(data_dir, "timetable_archives").sort_by("fetched_at").to_pylist()
    ):
        try:
            archive = zipfile.ZipFile(io.BytesIO(row.pop("payload")))
        except zipfile.BadZipFile:
            continue
        for name in archive.namelist():
            reader = csv.DictReader(
                io.StringIO(archive.read(name).decode("utf-8-sig"), newline="")
            )
            records = [
                {key: value or None for key, value in record.items()}
                for record in reader
            ]
            archive_members.append(
                {**row, "member": name, "header": reader.fieldnames, "records": records}
            )
    return archive_members


def load_expected_timetable(
    data_dir: str, archive_members: list[dict]
) -> dict[str, pa.Table]:
    """Build the four expected timetable tables from the latest version of each archive member."""
    tables = {}
    for name in ("stops", "stop_times"):
        schema = read_table(data_dir, name).schema
        records = [
            record
            for (*_, member), downloads in group_rows(
                archive_members, "agency_id", "feed", "member"
            ).items()
            if member == f"{name}.txt"
            for record in downloads[-1]["records"]
        ]
        string_schema = pa.schema([(column, pa.string()) for column in schema.names])
        tables[name] = pa.Table.from_pylist(records, string_schema).cast(schema)
        tables[f"{name}_feeder"] = schema.empty_table()
    return tables
