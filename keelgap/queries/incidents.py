"""Queries on the incidents that crews and watch officers reported."""

from pyspark.sql import DataFrame, SparkSession

from keelgap.operators import incidents
from keelgap.queries.inputs import build_default_detection, load_valid_fixes
from keelgap.sources.tables import read_table


def incident_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-minute speed and course of both vessels around each incident."""
    incidents_df = read_table(spark, data_dir, "incidents")
    return incidents.build_telemetry(incidents_df, load_valid_fixes(spark, data_dir))


def incident_witnesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find other vessels that were nearby at the time of each incident."""
    incidents_df = read_table(spark, data_dir, "incidents")
    return incidents.find_witnesses(incidents_df, load_valid_fixes(spark, data_dir))


def incident_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the response time of the first service craft to reach each incident."""
    incidents_df = read_table(spark, data_dir, "incidents")
    return incidents.summarise_response(incidents_df, load_valid_fixes(spark, data_dir))


def detection_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute detection recall by incident verdict and score threshold."""
    incidents_df = read_table(spark, data_dir, "incidents")
    return incidents.compute_recall(
        incidents_df, build_default_detection(spark, data_dir).events()
    )
