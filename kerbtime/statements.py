"""Build reference SQL statements for validating query results with DuckDB.

The `.sql` files next to the queries are reference implementations that favour clarity over
scalability. They read input tables by name and return instants as timezone-naive UTC timestamps.
A `-- uses: a, b` directive includes other files as CTEs with those names.
"""

import re
from pathlib import Path

# Macros available in the SQL files. Arguments must be plain column names.
_SQL_MACROS = {
    "DISTANCE": (
        "(2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians({2} - {0}) / 2), 2)"
        " + cos(radians({0})) * cos(radians({2})) * pow(sin(radians({3} - {1}) / 2), 2)))))"
    ),
    "IN_RANGE": "coalesce(abs({0}) <= 90 AND abs({1}) <= 180, false)",
    "USABLE": "coalesce(abs({0}) <= 90 AND abs({1}) <= 180 AND ({0} <> 0 OR {1} <> 0), false)",
    "SECONDS": (
        "(CASE WHEN regexp_full_match({0}, '[0-9][0-9]?:[0-5][0-9]:[0-5][0-9]') THEN"
        " {0}[:-7]::BIGINT * 3600 + {0}[-5:-4]::BIGINT * 60 + {0}[-2:]::BIGINT END)"
    ),
}
_MACRO_PATTERN = re.compile(rf"\b({'|'.join(_SQL_MACROS)})\(([\w., ]+)\)")
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether the named query has a reference SQL file."""
    return name in _SQL_FILES


def _collect_ctes(name: str, ctes: dict[str, str]) -> None:
    sql = _SQL_FILES[name].read_text()
    for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in dependencies.split(", "):
            _collect_ctes(dependency, ctes)
    body = _MACRO_PATTERN.sub(
        lambda match: _SQL_MACROS[match[1]].format(*match[2].split(", ")), sql
    )
    ctes.setdefault(name, body)


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for the named query."""
    ctes: dict[str, str] = {}
    _collect_ctes(name, ctes)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{body})" for cte_name, body in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
