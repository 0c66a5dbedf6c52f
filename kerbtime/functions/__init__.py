"""Native Spark column expressions for time, geometry and ping predicates."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import col, collect_list, from_json, lit, sort_array, struct

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def array_literal(values: list, element_type: str) -> Column:
    """Build an array literal as a single expression. The array may be large, nested or empty."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def collect_sorted(element: Column, *sort_cols: str) -> Column:
    """Aggregate a group's elements into an array ordered by `sort_cols`. For small groups only."""
    return sort_array(collect_list(struct(*sort_cols, element.alias("element"))))[
        "element"
    ]
