"""Builders for small test tables. All vessels and reports are synthetic."""

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from keelgap.functions.geo import EARTH_RADIUS_M
from keelgap.sources.tables import SCHEMAS

NOON = datetime(2021, 12, 13, 12, tzinfo=UTC)
CENTRE = (55.225, 14.245)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(seconds: int) -> datetime:
    """Return the timestamp ``seconds`` after ``NOON``, which falls in the month being searched."""
    return NOON + timedelta(seconds=seconds)


def place(
    north: float, east: float = 0, origin: tuple[float, float] = CENTRE
) -> dict[str, float]:
    """Return the coordinates offset from ``origin`` by ``north`` and ``east`` metres."""
    lat, lon = origin
    return {
        "lat": lat + math.degrees(north / EARTH_RADIUS_M),
        "lon": lon + math.degrees(east / EARTH_RADIUS_M / math.cos(math.radians(lat))),
    }


def make_fix(
    mmsi: int | None, seconds: int, north: float = 0, east: float = 0, **overrides
) -> dict:
    """Build a valid fix for a vessel under way, then apply ``overrides``."""
    defaults = {
        "mmsi": mmsi,
        "ts": timestamp_at(seconds),
        "mobile_type": "Class A",
        "sog": 10.0,
        "cog": 0.0,
    }
    return defaults | place(north, east) | overrides


def assign_fix_ids(*fixes: dict) -> list[dict]:
    """Assign sequential ids to the fixes in the order given, starting at 1."""
    return [{"fix_id": fix_id} | row for fix_id, row in enumerate(fixes, 1)]


def metres_between(a: dict, b: dict) -> float:
    """Return the great-circle distance between two points, computed from their chord length."""

    def to_unit_vector(row: dict) -> tuple[float, float, float]:
        lat = math.radians(row["lat"])
        lon = math.radians(row["lon"])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * EARTH_RADIUS_M
        * math.asin(min(math.dist(to_unit_vector(a), to_unit_vector(b)) / 2, 1))
    )


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    fields = (column.split() for column in SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema((n, _ARROW_TYPES[dtype]) for n, dtype in fields)
    )


def make_dataframe(
    spark: SparkSession, rows: list[dict], name: str = "fixes"
) -> DataFrame:
    """Create a DataFrame with the named table's schema; missing values are null."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
