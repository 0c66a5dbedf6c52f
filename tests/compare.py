"""Helpers for running the reference SQL and comparing tables regardless of row order."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from kerbtime.statements import build_statement

TABLES = (
    "position_log",
    "landed_files",
    "feed_snapshots",
    "timetable_archives",
    "stops",
    "stops_feeder",
    "stop_times",
    "stop_times_feeder",
    "trips",
    "service_calendar",
)


def sql(query: str, **tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against the given tables."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name, table in tables.items():
        connection.register(f"given_{name}", table)
        connection.execute(f"CREATE TABLE {name} AS FROM given_{name}")
    return connection.sql(query).to_arrow_table()


def read_table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def run_reference_sql(name: str, data_dir: str, **overrides: pa.Table) -> pa.Table:
    """Run the SQL statement `name` on the tables in `data_dir`, with optional table overrides."""
    tables = {table: read_table(data_dir, table) for table in TABLES}
    return sql(build_statement(name), **{**tables, **overrides})


def to_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table with timezone-naive UTC timestamps."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    naive_fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(naive_fields))


def to_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return rows as sorted tuples of `columns` (all by default), with nulls last."""
    table = to_arrow_table(data.select(list(columns)) if columns else data)
    sorted_table = table.sort_by([(name, "ascending") for name in table.column_names])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that schemas and rows match in any row order, comparing floats with a tolerance."""
    actual = to_arrow_table(actual)
    if isinstance(expected, list):
        assert all(set(row) == set(actual.column_names) for row in expected)
        expected = pa.Table.from_pylist(expected, actual.schema)
    expected = to_arrow_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows

    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-11, atol=1e-9, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            first_diff = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            assert (
                actual.slice(first_diff, 1).to_pylist()
                == expected.slice(first_diff, 1).to_pylist()
            )
