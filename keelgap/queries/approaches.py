"""Proximity queries beyond the standard detection pipeline."""

from pyspark.sql import DataFrame, SparkSession

from keelgap.operators import approach, cleaning, co_travel, contacts
from keelgap.queries.inputs import build_default_detection, load_valid_tracks


def worldwide_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find close passes of moving vessels worldwide, including at the antimeridian and the poles."""
    valid_fixes, tracks = load_valid_tracks(spark, data_dir)
    return contacts.aggregate_contacts_by_pair(
        cleaning.filter_under_way(valid_fixes), tracks
    )


def stationary_near_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find moving vessels that passed within 50 m of a moored or anchored vessel."""
    detection = build_default_detection(spark, data_dir)
    return contacts.find_near_hits(detection.cleaned, detection.tracks)


def interpolated_approach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's closest approach by interpolating positions between reports."""
    detection = build_default_detection(spark, data_dir)
    return approach.interpolate_closest_approach(detection.moving, detection.tracks)


def predicted_approach(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each minute, predict passes within 150 m in the next ten minutes at constant velocity."""
    detection = build_default_detection(spark, data_dir)
    return approach.predict_closest_approach(detection.moving, detection.tracks)


def nearest_vessel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each moving vessel's nearest neighbour within one nautical mile, per minute."""
    detection = build_default_detection(spark, data_dir)
    return approach.find_nearest_vessels(detection.moving, detection.tracks)


def approx_co_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vessel pairs that spent most of a day's sailing together, such as tows and convoys."""
    return co_travel.find_co_travelling_pairs(
        build_default_detection(spark, data_dir).moving
    )
