"""Helpers for comparing Spark results with DuckDB results and expected rows."""

import math
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from keelgap.queries import plain_sql
from keelgap.sources.tables import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def run_query(connection: duckdb.DuckDBPyConnection, sql: str) -> pa.Table:
    """Run a SQL statement or, if ``sql`` is a query name, that query's plain SQL."""
    statement = plain_sql.render_statement(sql) if plain_sql.has_statement(sql) else sql
    return connection.sql(statement).to_arrow_table()


def replace_fixes(connection: duckdb.DuckDBPyConnection, sql: str) -> None:
    """Replace the ``fixes`` view with the result of a SQL statement."""
    connection.execute(f"CREATE TABLE other_fixes AS {sql}")
    connection.execute("CREATE OR REPLACE VIEW fixes AS FROM other_fixes")


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as sorted tuples, with timestamps in UTC."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    got_rows = to_sorted_rows(actual)
    want_rows = _sort_rows(map(tuple, expected))
    for got, want in zip(got_rows, want_rows):
        assert _is_close(
            got, want
        ), f"{got} != {want} ({len(got_rows)} and {len(want_rows)} rows)"
    assert len(got_rows) == len(
        want_rows
    ), f"{len(got_rows)} rows instead of {len(want_rows)}"


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that the column names, column types and rows match."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _shape(actual) == _shape(expected), f"{_shape(actual)} != {_shape(expected)}"
    assert_rows_equal(actual, to_sorted_rows(expected))


def _shape(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float values first, so floating-point error cannot reorder rows."""

    def sort_key(row: tuple) -> tuple:
        exact = [
            (v is None, 0 if v is None or isinstance(v, float) else v) for v in row
        ]
        return exact, [v for v in row if isinstance(v, float)]

    return sorted(rows, key=sort_key)


def _is_close(got: object, want: object) -> bool:
    if got == want:
        return True
    if isinstance(got, tuple | list) and isinstance(want, tuple | list):
        return len(got) == len(want) and all(map(_is_close, got, want))
    both_numeric = isinstance(got, float) and isinstance(want, int | float)
    return both_numeric and math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
