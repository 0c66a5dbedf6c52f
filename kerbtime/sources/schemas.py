"""Schema definitions for the input and stored tables. All fields are nullable."""

# Ping fields, named as in the GTFS-Realtime JSON representation.
PING_FIELDS = {
    "timestamp": "bigint",
    "trip": {
        "tripId": "string",
        "startTime": "string",
        "startDate": "string",
        "routeId": "string",
    },
    "position": {
        "latitude": "double",
        "longitude": "double",
        "bearing": "double",
        "speed": "double",
    },
    "vehicle": {"id": "string", "licensePlate": "string"},
}
# Fields added to the feeds after the position log schema was defined.
LATER_PING_FIELDS = {"occupancyStatus": "string", "position": {"odometer": "double"}}

Fields = dict[str, "str | Fields"]


def to_ddl(fields: Fields) -> str:
    """Convert a possibly nested mapping of field names to types into a DDL schema string."""
    field_ddls = (
        (
            f"`{name}` struct<{to_ddl(dtype)}>"
            if isinstance(dtype, dict)
            else f"`{name}` {dtype}"
        )
        for name, dtype in fields.items()
    )
    return ", ".join(field_ddls)


def nested_field(path: list[str], dtype: str) -> Fields:
    """Build a nested schema with a single field of type `dtype` at `path`."""
    return {path[0]: nested_field(path[1:], dtype) if path[1:] else dtype}


def with_fields(fields: Fields, added: Fields) -> Fields:
    """Recursively merge `added` into a copy of `fields`, raising `ValueError` on type conflicts."""
    merged = dict(fields)
    for name, dtype in added.items():
        existing_type = merged.setdefault(name, dtype)
        if isinstance(existing_type, dict) and isinstance(dtype, dict):
            merged[name] = with_fields(existing_type, dtype)
        elif existing_type != dtype:
            raise ValueError(
                f"Field {name} is {existing_type} and cannot become {dtype}."
            )
    return merged


# Timetable archive members with explicit schemas. IDs, names and times remain strings.
MEMBER_FIELDS = {
    "routes": {
        "route_id": "string",
        "route_short_name": "string",
        "route_long_name": "string",
        "route_type": "int",
    },
    "stops": {
        "stop_id": "string",
        "stop_code": "string",
        "stop_name": "string",
        "stop_lat": "double",
        "stop_lon": "double",
    },
    "stop_times": {
        "trip_id": "string",
        "arrival_time": "string",
        "departure_time": "string",
        "stop_id": "string",
        "stop_sequence": "bigint",
        "stop_headsign": "string",
        "shape_dist_traveled": "double",
    },
}

POSITION_LOG_SCHEMA = f"{to_ddl(PING_FIELDS)}, loaded_at timestamp"
LANDED_FILES_SCHEMA = "object_name string, city_id bigint, polled_at timestamp, modified_at timestamp, content string"
FEED_SNAPSHOTS_SCHEMA = "snapshot_id bigint, city_id bigint, feed string, polled_at timestamp, payload binary"
TIMETABLE_ARCHIVES_SCHEMA = "archive_id bigint, agency_id bigint, feed string, fetched_at timestamp, payload binary"
TRIPS_SCHEMA = (
    "trip_id string, route_id string, service_id string, direction_id bigint,"
    " trip_headsign string, feed string"
)
WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
SERVICE_CALENDAR_SCHEMA = (
    f"service_id string, {to_ddl(dict.fromkeys(WEEKDAYS, 'bigint'))},"
    " start_date string, end_date string"
)

POSITION_FIELDS = {
    "position_timestamp": "timestamp",
    "position_date": "date",
    "actual_arrival_time": "timestamp_ntz",
    "trip_id": "string",
    "route_id": "string",
    "latitude": "decimal(38,9)",
    "longitude": "decimal(38,9)",
    "bearing": "decimal(38,9)",
    "speed": "decimal(38,9)",
    "vehicle_id": "string",
    "vehicle_license_plate": "string",
}
SCHEDULE_FIELDS = {
    "stop_id": "string",
    "stop_name": "string",
    "stop_lat": "double",
    "stop_lon": "double",
    "arrival_time": "string",
    "departure_time": "string",
    "trip_id": "string",
    "stop_sequence": "bigint",
    "max_stop_sequence": "bigint",
}
MART_FIELDS = {
    "position_timestamp": "timestamp",
    "actual_arrival_time": "timestamp_ntz",
    "planned_arrival_time": "timestamp_ntz",
    "planned_departure_time": "timestamp_ntz",
    "position_date": "date",
    "route_id": "string",
    "trip_id": "string",
    "stop_id": "string",
    "stop_sequence": "bigint",
    "longitude": "decimal(38,9)",
    "latitude": "decimal(38,9)",
    "stop_lon": "double",
    "stop_lat": "double",
    "min_distance": "double",
}
