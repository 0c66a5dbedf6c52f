"""Decode GTFS-Realtime protobuf snapshots into nested ping records."""

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from kerbtime.sources.schemas import PING_FIELDS, to_ddl

# The subset of the GTFS-Realtime specification to decode, as (field name, number, type).
PROTO_MESSAGES = {
    "Feed": [("header", 1, "Header"), ("entity", 2, "repeated Entity")],
    "Header": [("version", 1, "string"), ("timestamp", 3, "uint64")],
    "Entity": [("id", 1, "string"), ("vehicle", 4, "Ping")],
    "Ping": [
        ("trip", 1, "Trip"),
        ("position", 2, "Position"),
        ("timestamp", 5, "uint64"),
        ("vehicle", 8, "Vehicle"),
    ],
    "Trip": [
        ("tripId", 1, "string"),
        ("startTime", 2, "string"),
        ("startDate", 3, "string"),
        ("routeId", 5, "string"),
    ],
    "Position": [
        ("latitude", 1, "float"),
        ("longitude", 2, "float"),
        ("bearing", 3, "float"),
        ("speed", 5, "float"),
    ],
    "Vehicle": [("id", 1, "string"), ("licensePlate", 3, "string")],
}
DECODED_SCHEMA = (
    f"status string, header_epoch bigint, pings array<struct<{to_ddl(PING_FIELDS)}>>"
)


def _build_feed_class() -> type:
    """Build the top-level `Feed` protobuf message class from `PROTO_MESSAGES`."""
    try:
        from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
    except ImportError as error:
        raise ImportError(
            "Decoding snapshots needs the protobuf package on executors."
        ) from error

    field_proto = descriptor_pb2.FieldDescriptorProto
    file_proto = descriptor_pb2.FileDescriptorProto(name="snapshot.proto")
    for message_name, fields in PROTO_MESSAGES.items():
        message = file_proto.message_type.add(name=message_name)
        for name, number, type_spec in fields:
            repeated, _, type_name = type_spec.rpartition(" ")
            label = (
                field_proto.LABEL_REPEATED if repeated else field_proto.LABEL_OPTIONAL
            )
            field = message.field.add(name=name, number=number, label=label)
            if type_name in PROTO_MESSAGES:
                field.type, field.type_name = field_proto.TYPE_MESSAGE, f".{type_name}"
            else:
                field.type = field_proto.Type.Value(f"TYPE_{type_name.upper()}")
    pool = descriptor_pool.DescriptorPool()
    pool.Add(file_proto)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("Feed"))


def _message_to_dict(message) -> dict:
    """Convert a message's populated fields to a dict, omitting integers that overflow bigint."""
    record = {}
    for field, value in message.ListFields():
        if field.message_type:
            record[field.name] = _message_to_dict(value)
        elif isinstance(value, bytes):
            record[field.name] = value.decode(errors="replace")
        elif not (isinstance(value, int) and value >= 2**63):
            record[field.name] = value
    return record


def _decode(feed_class: type, payload: bytes | None) -> dict:
    from google.protobuf.message import DecodeError

    if payload is None:
        return {"status": "missing"}
    try:
        feed = feed_class.FromString(payload)
    except DecodeError:
        return {"status": "corrupt"}
    return {
        "status": "ok",
        "header_epoch": _message_to_dict(feed.header).get("timestamp"),
        "pings": [_message_to_dict(entity.vehicle) for entity in feed.entity],
    }


def _decode_batches(
    batches: Iterator[pa.RecordBatch],
    widening: list[pa.DataType],
    chunk_rows: int = 256,
) -> Iterator[pa.RecordBatch]:
    feed_class = _build_feed_class()
    float_schema, string_schema, double_schema = widening
    for batch in batches:
        for offset in range(0, len(batch), chunk_rows):
            chunk = batch.slice(offset, chunk_rows)
            snapshots = [
                _decode(feed_class, payload) for payload in chunk["payload"].to_pylist()
            ]
            decoded = (
                pa.array(snapshots, float_schema)
                .cast(string_schema)
                .cast(double_schema)
            )
            yield chunk.drop_columns("payload").append_column("decoded", decoded)


def decode_snapshots(df: DataFrame) -> DataFrame:
    """Replace each `payload` with its decoded `status`, `header_epoch` and `pings` array.

    The status is 'missing' for a null payload, 'corrupt' for a malformed message and 'ok'
    otherwise. Each entity produces one ping, and unknown fields are ignored. Supports streaming
    DataFrames.
    """
    # Cast floats to doubles via their shortest string form, so 101.58082 is not 101.580818...
    widening = [
        to_arrow_type(StructType.fromDDL(DECODED_SCHEMA.replace("double", dtype)))
        for dtype in ("float", "string", "double")
    ]
    metadata_schema = df.drop("payload").schema
    schema = StructType(list(metadata_schema)).add(
        "decoded", StructType.fromDDL(DECODED_SCHEMA)
    )
    decoded_df = df.mapInArrow(
        functools.partial(_decode_batches, widening=widening), schema
    )
    return decoded_df.select(*metadata_schema.names, "decoded.*")


def explode_snapshot_pings(decoded_df: DataFrame) -> DataFrame:
    """Explode decoded snapshots into one nested row per ping, retaining the snapshot metadata."""
    return decoded_df.select("*", inline("pings")).drop(
        "status", "header_epoch", "pings"
    )
