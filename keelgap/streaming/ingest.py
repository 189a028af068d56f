"""Streaming ingestion of valid fixes from daily files into a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from keelgap.functions import clock
from keelgap.operators import cleaning
from keelgap.sources.daily_files import stream_reports
from keelgap.sources.tables import REPORT_SCHEMA
from keelgap.streaming.live_table import with_trigger


def start_ingest_stream(
    spark: SparkSession,
    input_dir: str,
    path: str,
    interval: str | None = None,
    decimal_comma: bool = False,
    batch_bytes: int | None = None,
) -> StreamingQuery:
    """Start or resume ingesting valid fixes from ``input_dir``, partitioned by UTC day.

    Spark's file sink logs each batch's files, so rows are written exactly once across restarts.
    """
    writer = (
        cleaning.filter_valid(
            stream_reports(spark, input_dir, decimal_comma, batch_bytes)
        )
        .withColumn("day", clock.utc_day())
        .writeStream.format("parquet")
        .partitionBy("day")
        .option("checkpointLocation", f"{path}/checkpoint")
    )
    return with_trigger(writer, interval).start(f"{path}/fixes")


def read_stored_fixes(spark: SparkSession, path: str) -> DataFrame:
    """Read the fixes written by :func:`start_ingest_stream`, including the ``day`` column."""
    return spark.read.schema(f"{REPORT_SCHEMA}, day date").parquet(f"{path}/fixes")


def compute_daily_totals(fixes: DataFrame) -> DataFrame:
    """Return the fix count and the first and last timestamps per vessel and day."""
    return fixes.groupBy("mmsi", "day").agg(
        expr("count(*) AS n_fixes"),
        expr("min(ts) AS first_ts"),
        expr("max(ts) AS last_ts"),
    )
