"""Reference implementations of the jobs in plain DuckDB SQL, for tests and documentation.

Each `.sql` file sits next to the job that it is named after. It defines the result as directly as
possible, using brute-force comparison where the job searches, and may query other files by name.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")

# Macros shared by the SQL files, invoked as $name(argument, ...).
_MACROS = {
    "local": "timezone('America/Los_Angeles', {0})",
    "floor_time": "to_timestamp(floor(epoch({0}) / {1}) * {1})",
    "finite": "CASE WHEN isfinite({0}) THEN {0} END",
    "number": r"""CASE WHEN regexp_full_match({0}, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        AND isfinite(try_cast({0} AS DOUBLE)) THEN try_cast({0} AS DOUBLE) END""",
    "position": "({0} BETWEEN -90 AND 90 AND {1} BETWEEN -180 AND 180)",
    "in_box": "({0} > 37.2781261 AND {0} < 38.063446 AND {1} > -122.683496 AND {1} < -121.814281)",
    "on_box": "({0} BETWEEN 37.2781261 AND 38.063446 AND {1} BETWEEN -122.683496 AND -121.814281)",
    "degrees": "sqrt(({0} - {2}) * ({0} - {2}) + ({1} - {3}) * ({1} - {3}))",
}
_MACRO_PATTERN = re.compile(r"\$(\w+)\(([^()]*)\)")


def _lambert_distance_sql() -> str:
    """Return a SQL template for Lambert's textbook formula, taking lat1, lon1, lat2, lon2."""
    beta1, beta2 = (
        f"atan((1 - 1 / 298.257223563) * tan(radians({{{n}}})))" for n in (0, 2)
    )
    p = f"(({beta1} + {beta2}) / 2)"
    q = f"(({beta2} - {beta1}) / 2)"
    lon_term = f"cos({beta1}) * cos({beta2}) * pow(sin(radians({{3}} - {{1}}) / 2), 2)"
    s = f"(2 * asin(sqrt(least(1, pow(sin({q}), 2) + {lon_term}))))"
    x = f"({s} - sin({s})) * pow(sin({p}) * cos({q}) / cos({s} / 2), 2)"
    y = f"({s} + sin({s})) * pow(cos({p}) * sin({q}) / greatest(sin({s} / 2), 1e-300), 2)"
    return f"(6378.137 * ({s} - ({x} + {y}) / 298.257223563 / 2))"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def exists(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return name in _load_sql_files()


def text(name: str) -> str:
    """Return a file's query with macros expanded; it may still reference other files."""
    return _expand_macros(_load_sql_files()[name])


def inputs(query: str) -> list[str]:
    """Return the files that a query transitively depends on, in topological order."""
    dependencies = {}
    for name in _TABLE_NAME.findall(query):
        if exists(name) and name not in dependencies:
            dependencies |= dict.fromkeys([*inputs(_load_sql_files()[name]), name])
    return list(dependencies)


def build_standalone_query(query: str) -> str:
    """Inline a query's dependencies as CTEs, producing one statement over the raw tables."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{text(name)})" for name in inputs(query)
    )
    query = _expand_macros(query)
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def load_statement(name: str) -> str:
    """Load a SQL file as a standalone statement; see `build_standalone_query`."""
    return build_standalone_query(_load_sql_files()[name])


def _expand_macros(query: str) -> str:
    macros = _MACROS | {"km": _lambert_distance_sql()}
    return _MACRO_PATTERN.sub(
        lambda match: macros[match[1]].format(*match[2].split(", ")), query
    )
