"""Schemas and readers for the tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# Position report columns and types, in the column order of the daily files.
REPORT_TYPES = {
    "ts": "timestamp",
    "mobile_type": "string",
    "mmsi": "bigint",
    "lat": "double",
    "lon": "double",
    "nav_status": "string",
    "sog": "double",
    "cog": "double",
    "heading": "string",
    "name": "string",
    "ship_type": "string",
}
REPORT_COLUMNS = tuple(REPORT_TYPES)
REPORT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in REPORT_TYPES.items()
)
FIX_COLUMNS = ("fix_id", *REPORT_COLUMNS)

SCHEMAS = {
    "fixes": f"fix_id bigint, {REPORT_SCHEMA}",
    "late_fixes": (
        "delivery_id bigint, delivered_at timestamp, withdrawn boolean, "
        f"fix_id bigint, {REPORT_SCHEMA}"
    ),
    "report_lines": "file_name string, line_no bigint, line string",
    "static_reports": (
        "report_id bigint, mmsi bigint, ts timestamp, imo string, callsign string, name string, "
        "ship_type string, cargo_type string, width double, length double, device_type string, "
        "draught double, destination string, eta string, data_source string, "
        "size_a double, size_b double, size_c double, size_d double"
    ),
    "incidents": (
        "incident_id bigint, mmsi_a bigint, mmsi_b bigint, ts timestamp, lat double, lon double, "
        "verdict string, remark string"
    ),
    "watch_areas": (
        "area_id bigint, area_name string, kind string, center_lat double, center_lon double, "
        "radius_nm double, start_date date, end_date date"
    ),
    "score_profiles": (
        "profile_id bigint, profile_name string, dist_close int, dist_medium int, dist_far int, "
        "cog_large int, cog_medium int, sog_decel int, sog_accel int, sparse_gap int, "
        "last_signal int"
    ),
}


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files with the schema of ``table_name`` to avoid schema inference."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def stream_reader(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Return a stream reader that limits micro-batches to about ``batch_bytes``, if set."""
    reader = spark.readStream
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory."""
    return read_parquet(spark, f"{data_dir}/{table_name}.parquet", table_name)


def read_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of typed but uncleaned position reports."""
    return read_table(spark, data_dir, "fixes")
