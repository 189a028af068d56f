"""Data quality queries for the feed and for individual transmitters."""

from pyspark.sql import DataFrame, SparkSession

from keelgap.operators import quality, silence, sketches
from keelgap.operators.sequencing import track_order
from keelgap.queries.inputs import (
    build_default_detection,
    load_valid_fixes,
    load_valid_tracks,
)
from keelgap.sources.tables import read_fixes


def dedupe_receptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reports received by multiple shore stations and count the copies."""
    return quality.deduplicate_receptions(read_fixes(spark, data_dir))


def vessel_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise invalid, duplicate and late reports and position jumps per transmitter."""
    fixes_df = read_fixes(spark, data_dir)
    return quality.compute_transmitter_quality(fixes_df, track_order(fixes_df))


def ghost_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corrupted MMSIs that only duplicate a real vessel's track, causing false collisions."""
    return quality.ghost_identities(load_valid_fixes(spark, data_dir))


def shared_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find MMSIs used by two transmitters at once, based on repeated position jumps."""
    return quality.find_shared_identities(*load_valid_tracks(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting gaps longer than two minutes for vessels under way."""
    return silence.reporting_gaps(*load_valid_tracks(spark, data_dir))


def last_signal_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify whether each vessel went silent, slowed or left after its last moving fix."""
    moving_df = build_default_detection(spark, data_dir).moving
    return silence.last_signal_causes(moving_df, load_valid_fixes(spark, data_dir))


def approx_vessels_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct vessel count for each grid cell, per day and overall."""
    return sketches.estimate_vessels_per_cell(load_valid_fixes(spark, data_dir))


def approx_interval_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reporting interval quantiles by transmitter class and speed."""
    return sketches.estimate_interval_quantiles(*load_valid_tracks(spark, data_dir))


def approx_heavy_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's heavy hitters: the transmitters with the highest report volume."""
    return sketches.find_heavy_hitters(read_fixes(spark, data_dir))
