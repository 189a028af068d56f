"""Queries for each cleaning stage."""

from pyspark.sql import DataFrame, SparkSession

from keelgap.functions import rules
from keelgap.operators import cleaning, quality
from keelgap.operators.sequencing import track_order
from keelgap.plans.detection import Detection
from keelgap.queries.inputs import (
    build_default_detection,
    load_valid_fixes,
    load_valid_tracks,
)
from keelgap.sources.tables import FIX_COLUMNS, read_fixes

_CLEANED_COLUMNS = (*FIX_COLUMNS, "dist_center_km")
_MOVING_COLUMNS = ("fix_id", "mmsi", "ts", "lat", "lon", "sog", "cog", "name")


def filter_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid ship position reports, with no area or time filter."""
    return load_valid_fixes(spark, data_dir)


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid fixes in the configured month."""
    return load_valid_fixes(spark, data_dir).filter(rules.in_period())


def filter_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month's valid fixes inside the search area's bounding box."""
    return filter_time_range(spark, data_dir).filter(rules.in_bounding_box())


def filter_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month's valid fixes in the search area, with their distance from its centre."""
    return cleaning.filter_in_scope(read_fixes(spark, data_dir))


def haversine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid fix's great-circle distance from the centre of the search area."""
    distance = rules.km_from_centre().alias("dist_center_km")
    return load_valid_fixes(spark, data_dir).select("fix_id", "lat", "lon", distance)


def implied_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance, elapsed time and speed between consecutive valid fixes, and flag jumps."""
    return cleaning.with_steps(*load_valid_tracks(spark, data_dir), "fix_id").select(
        "fix_id",
        "mmsi",
        "prev_fix_id",
        "step_km",
        "dt_sec",
        cleaning.implied_knots().alias("implied_knots"),
        cleaning.is_jump().alias("is_jump"),
    )


def remove_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove position jumps from the valid fixes, with no area or time filter."""
    return cleaning.remove_jumps(*load_valid_tracks(spark, data_dir)).select(
        *FIX_COLUMNS
    )


def cleaned_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise, count and return valid fixes in the configured month and area, without jumps."""
    return Detection.keeping(
        build_default_detection(spark, data_dir).cleaned.select(*_CLEANED_COLUMNS)
    ).cleaned


def drop_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned fixes, excluding rescue, coast guard, tug and pilot craft."""
    return cleaning.drop_service_craft(
        build_default_detection(spark, data_dir).cleaned
    ).select(*_MOVING_COLUMNS)


def filter_moving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned fixes of vessels under way, including service craft."""
    return cleaning.filter_under_way(
        build_default_detection(spark, data_dir).cleaned
    ).select(*_MOVING_COLUMNS)


def moving_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detection input: cleaned fixes of vessels under way, excluding service craft."""
    return build_default_detection(spark, data_dir).moving.select(*_MOVING_COLUMNS)


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fixes and vessels remaining after each cleaning stage."""
    fixes = read_fixes(spark, data_dir)
    return quality.count_by_stage(fixes, track_order(fixes))
