"""Write and parse files in the landing directory: one JSON Lines file per city and poll."""

import uuid
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    format_string,
    from_json,
    get,
    inline,
    lit,
    make_valid_utf8,
    posexplode,
    replace,
    schema_of_variant,
    split,
    struct,
    to_json,
    udf,
    unix_micros,
    unix_seconds,
    when,
)

from kerbtime.functions.clock import to_wall_date
from kerbtime.functions.pings import LOAD_WINDOW_SECONDS
from kerbtime.sources.files import FileStore
from kerbtime.sources.schemas import PING_FIELDS, Fields, to_ddl, with_fields

POLL_PREFIX = "realtime_poll_json/"
POLL_KEY = ("city_id", "polled_at")
# Use a random name so the sentinel cannot collide with a field in the input.
_SENTINEL_FIELD = f"seal_{uuid.uuid4().hex}"


def ping_json(ping: Column) -> Column:
    """Serialise a ping struct to a JSON line, quoting the timestamp and omitting null fields."""
    formatted_ping = ping.withField("timestamp", ping["timestamp"].cast("string"))
    return to_json(formatted_ping, {"ignoreNullFields": "true"})


def poll_file_name() -> Column:
    """Build a poll file's `object_name`, partitioned by city and UTC date."""
    return format_string(
        f"{POLL_PREFIX}city_id=%d/day=%s/polled_us=%d.json",
        "city_id",
        to_wall_date(unix_seconds("polled_at")).cast("string"),
        unix_micros("polled_at"),
    ).alias("object_name")


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, substituting the replacement character for invalid sequences."""
    return make_valid_utf8(content.cast("string"))


def write_polls(polls_df: DataFrame, folder: str) -> DataFrame:
    """Write each poll's `content` to a file and replace the column with its `object_name`.

    Writes are lazy and happen when a row is evaluated. Unchanged files are not rewritten, so
    incremental loads do not ingest them again.
    """
    store = FileStore(polls_df.sparkSession, folder)
    df = polls_df.select("*", poll_file_name())

    def write_file(path: str, content: bytes) -> bool:
        store.put(path, content)
        return True

    # Disable Arrow so a worker buffers 100 files at a time instead of 10,000. Call the UDF in a
    # filter so column pruning cannot remove it from the plan.
    write_udf = udf(write_file, "boolean", useArrow=False).asNondeterministic()
    return df.filter(write_udf("object_name", col("content").cast("binary"))).drop(
        "content"
    )


def read_polls(files_df: DataFrame) -> DataFrame:
    """Parse files written by `write_polls` into nested pings with `city_id` and `polled_at`."""
    ping = from_json(
        "line", to_ddl({**PING_FIELDS, "timestamp": "string"}), {"mode": "FAILFAST"}
    )
    pings_df = split_lines(files_df).select(*POLL_KEY, inline(array(ping)))
    return pings_df.withColumn("timestamp", col("timestamp").cast("bigint"))


def filter_poll_files(files_df: DataFrame) -> DataFrame:
    """Keep files under `POLL_PREFIX`, excluding copies under other prefixes."""
    return files_df.filter(col("object_name").startswith(POLL_PREFIX))


def window_start(run_time: datetime) -> datetime:
    """Return the inclusive start of the load window ending at `run_time`."""
    return run_time - timedelta(seconds=LOAD_WINDOW_SECONDS)


def in_load_window(run_time: datetime) -> Column:
    """Return a predicate for files modified in `[window_start(run_time), run_time)`."""
    if run_time.tzinfo is None:
        raise ValueError("The run time needs a time zone.")
    modified_at = col("modified_at")
    return (modified_at >= lit(window_start(run_time))) & (modified_at < lit(run_time))


def split_lines(df: DataFrame) -> DataFrame:
    """Explode `content` into one row per non-blank `line`, with a 1-based `line_no`."""
    lines = split(replace("content", lit("\r\n"), lit("\n")), "\n")
    return (
        df.select(
            *df.drop("content").columns, posexplode(lines).alias("line_no", "line")
        )
        .filter(col("line").startswith("{") | col("line").rlike(r"(?U)\S"))
        .withColumn("line_no", col("line_no").cast("bigint") + 1)
    )


def _to_parse_types(fields: Fields) -> Fields:
    """Map declared types to parsing types. Spark's JSON reader coerces any value to a string and
    rejects quoted integers, so parse strings as variants and integers as strings."""
    overrides = {"string": "variant", "bigint": "string"}
    return {
        name: (
            _to_parse_types(dtype)
            if isinstance(dtype, dict)
            else overrides.get(dtype, dtype)
        )
        for name, dtype in fields.items()
    }


def _cast_to_declared_type(
    value: Column, dtype: "str | Fields"
) -> tuple[Column, Column]:
    """Cast a value from its `_to_parse_types` type to `dtype`, returning `(value, is_valid)`."""
    if dtype == "string":
        is_valid_type = schema_of_variant(value).isin("STRING", "VOID")
        return value.try_cast("string"), value.isNull() | is_valid_type
    if dtype == "bigint":
        int_value = when(value.rlike(r"\A-?[0-9]+\z"), value.try_cast("bigint"))
        return int_value, value.isNull() | int_value.isNotNull()
    if isinstance(dtype, str):
        return value, lit(True)
    field_cols, all_valid = [], lit(True)
    for name, field_type in dtype.items():
        field_col, is_valid_type = _cast_to_declared_type(value[name], field_type)
        field_cols.append(field_col.alias(name))
        all_valid &= is_valid_type
    return when(value.isNotNull(), struct(*field_cols)), all_valid


def _with_optimiser_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so it is not inlined into downstream filters."""
    return explode(array(expr))


def parse_lines(
    lines_df: DataFrame, fields: Fields = PING_FIELDS, allow_non_finite: bool = False
) -> DataFrame:
    """Parse each `line` into ping columns, preserving invalid lines in `bad_line`.

    A line is valid (`bad_line` is null) if it is exactly one JSON object whose known fields match
    their declared types. Integers may be quoted, and `allow_non_finite` permits NaN and infinite
    doubles. Unknown fields are ignored. Supports streaming DataFrames.
    """
    # The parser ignores text after the first value. To detect it, wrap the line in an array and
    # append a sentinel, which is the second element only if the line is exactly one value.
    wrapped_json = concat(
        lit(f'{{"{_SENTINEL_FIELD}":['),
        col("line"),
        lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
    )
    schema = f"{_SENTINEL_FIELD} array<struct<{to_ddl(_to_parse_types(fields))}, {_SENTINEL_FIELD} boolean>>, error string"
    options = {
        "columnNameOfCorruptRecord": "error",
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(allow_non_finite).lower(),
    }
    parsed_df = lines_df.withColumn(
        "json", _with_optimiser_barrier(from_json(wrapped_json, schema, options))
    )

    elements = col("json")[_SENTINEL_FIELD]
    is_valid = col("json.error").isNull() & get(elements, 1)[_SENTINEL_FIELD]
    is_valid &= col("ping").isNotNull()
    field_cols = []
    for name, dtype in fields.items():
        field_col, is_valid_type = _cast_to_declared_type(col("ping")[name], dtype)
        field_cols.append(field_col.alias(name))
        is_valid &= is_valid_type
    return (
        parsed_df.withColumn("ping", get(elements, 0))
        .withColumn(
            "bad_line",
            _with_optimiser_barrier(when(is_valid, None).otherwise(col("line"))),
        )
        .select(*lines_df.drop("line").columns, *field_cols, "bad_line")
    )


def filter_valid_lines(df: DataFrame) -> DataFrame:
    """Keep successfully parsed pings and drop the `bad_line` column."""
    return df.filter(col("bad_line").isNull()).drop("bad_line")


def bad_lines(df: DataFrame) -> DataFrame:
    """Return the lines rejected by `parse_lines`, with their source file and line number."""
    return df.filter(col("bad_line").isNotNull()).select(
        "object_name", "line_no", "bad_line"
    )


def parse_landed_pings(
    files_df: DataFrame, extra_fields: Fields | None = None
) -> DataFrame:
    """Parse valid nested pings from all poll files, retaining the file metadata columns."""
    fields = with_fields(PING_FIELDS, extra_fields or {})
    return filter_valid_lines(
        parse_lines(split_lines(filter_poll_files(files_df)), fields)
    )
