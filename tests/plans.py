"""Helpers for inspecting DataFrame physical plans."""

import io
from contextlib import redirect_stdout
from itertools import takewhile

from pyspark.sql import DataFrame


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def _indent_depth(line: str) -> int:
    return len(line) - len(line.lstrip(" :+-"))


def find_subtrees(plan: str, node_name: str) -> list[str]:
    """Return the subtree below each plan line that contains `node_name`."""
    lines = plan.splitlines()
    return [
        "\n".join(
            takewhile(
                lambda next_line: _indent_depth(next_line) > _indent_depth(line),
                lines[index + 1 :],
            )
        )
        for index, line in enumerate(lines)
        if node_name in line
    ]
