"""Vessel names and types derived from reported fixes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keelgap.functions import rules
from keelgap.operators.lookups import Lookup

UNKNOWN_NAME = "UNKNOWN"
UNLISTED_NAME = "?"
UNDEFINED_TYPE = "Undefined"


def get_first_reported_names(fixes: DataFrame) -> DataFrame:
    """Return each vessel's earliest non-blank name, trimmed, as ``vessel_name``."""
    return (
        fixes.withColumn("name", rules.trim_to_null("name"))
        .filter("name IS NOT NULL")
        .groupBy("mmsi")
        .agg(expr("min_by(name, struct(ts, fix_id)) AS vessel_name"))
    )


def with_labels(vessels: DataFrame, names: DataFrame) -> DataFrame:
    """Add a ``label`` with the vessel's name and MMSI for display on maps."""
    label = expr(
        f"concat(coalesce(vessel_name, '{UNKNOWN_NAME}'), ' (MMSI ', mmsi, ')')"
    )
    named_vessels = Lookup(names, "mmsi").join_to(vessels, "left")
    return named_vessels.withColumn("label", label).drop("vessel_name")


def get_most_frequent_types(fixes: DataFrame) -> DataFrame:
    """Return each vessel's most frequent defined ``ship_type``, omitting vessels without one."""
    return (
        fixes.filter(f"ship_type != '{UNDEFINED_TYPE}'")
        .groupBy("mmsi", "ship_type")
        .count()
        .groupBy("mmsi")
        .agg(expr("min_by(ship_type, struct(-count, ship_type)) AS ship_type"))
    )
