"""Queries on individual vessel tracks."""

from pyspark.sql import DataFrame, SparkSession

from keelgap.operators import cleaning, despiking, movement, simplification, smoothing
from keelgap.queries.inputs import (
    load_tracks_with_spikes,
    build_default_detection,
    load_valid_tracks,
)


def vessel_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where and for how long vessels were moored or at anchor."""
    return movement.find_stops(*load_valid_tracks(spark, data_dir))


def daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance and time sailed per vessel and UTC day."""
    return movement.daily_distance(*load_valid_tracks(spark, data_dir))


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the cleaned tracks to one position per vessel and minute."""
    detection = build_default_detection(spark, data_dir)
    return movement.resample(detection.cleaned, detection.tracks)


def sharp_manoeuvres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hard turns and emergency stops over a one-minute window."""
    detection = build_default_detection(spark, data_dir)
    return movement.sharp_manoeuvres(detection.moving, detection.tracks)


def despike_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each valid fix as kept, repeat or jump relative to the last accepted fix."""
    return despiking.despike(*load_valid_tracks(spark, data_dir))


def split_shared_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the fixes of shared MMSIs into one track per transmitter."""
    return despiking.split_shared_tracks(*load_valid_tracks(spark, data_dir))


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify the cleaned tracks so that dropped positions can be reconstructed within 25 m."""
    detection = build_default_detection(spark, data_dir)
    return simplification.simplify(
        cleaning.deduplicate_per_second(detection.cleaned, detection.tracks)
    )


def smooth_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vessel's position and velocity, with uncertainty, at each report time."""
    return smoothing.smooth(*load_tracks_with_spikes(spark, data_dir))
