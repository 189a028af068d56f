"""Reference implementations of the queries in DuckDB SQL, used as test oracles.

The files in ``sql/`` favour obvious correctness over performance: they use whole-track windows
and all-pairs joins. A file may reference another by name, as a table, and may use the macros
defined below.
"""

import re
from pathlib import Path

_FILES = {
    path.stem: path for path in sorted((Path(__file__).parent / "sql").glob("*.sql"))
}

_HAVERSINE_KM_SQL = (
    "(2 * 6371.0088e0 * asin(sqrt(pow(sin(radians({2} - {0}) / 2), 2)"
    " + cos(radians({0})) * cos(radians({2})) * pow(sin(radians({3} - {1}) / 2), 2))))"
)
_SQL_MACROS = {
    "distance_km": _HAVERSINE_KM_SQL,
    "distance_m": f"({_HAVERSINE_KM_SQL} * 1000)",
    "utc_day": "(DATE '1970-01-01' + floor(epoch({0}) / 86400)::INTEGER)",
    "seconds": "epoch({0})::BIGINT",
}


def has_statement(name: str) -> bool:
    """Return whether reference SQL exists for the query."""
    return name in _FILES


def render_statement(name: str) -> str:
    """Render a self-contained SELECT over the input tables, with dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _FILES[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if dependency in _FILES and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return re.sub(
        rf"\b({'|'.join(_SQL_MACROS)})\(([^()]*)\)",
        lambda match: _SQL_MACROS[match[1]].format(*match[2].split(", ")),
        f"WITH {cte_definitions}\nSELECT * FROM {name}",
    )
