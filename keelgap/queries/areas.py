"""Queries per watch area."""

from pyspark.sql import DataFrame, SparkSession

from keelgap.operators import areas, ranking
from keelgap.operators.contacts import PAIR_KEYS
from keelgap.plans.detection import Detection
from keelgap.queries.inputs import load_valid_fixes, load_valid_tracks
from keelgap.sources.tables import read_fixes, read_table


def area_top_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most dangerous encounters per sea watch area, searching each independently."""
    sea_areas = read_table(spark, data_dir, "watch_areas").filter("kind = 'sea'")
    detection = Detection.per_area(read_fixes(spark, data_dir), sea_areas)
    top_events = ranking.top_n_per_group(
        detection.events(), ["area_id"], detection.settings.top_n, "nth"
    )
    return top_events.selectExpr(
        "area_id",
        "bigint(nth) AS event_rank",
        *PAIR_KEYS,
        "collision_ts",
        "dist_m",
        "danger_score"
    )


def area_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fixes and vessels per watch area and day."""
    watch_areas = read_table(spark, data_dir, "watch_areas")
    return areas.aggregate_daily_traffic(load_valid_fixes(spark, data_dir), watch_areas)


def area_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's visits to each watch area, with entry and exit times."""
    valid_fixes, tracks = load_valid_tracks(spark, data_dir)
    return areas.find_area_visits(
        valid_fixes, read_table(spark, data_dir, "watch_areas"), tracks
    )


def harbour_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate passages between harbours and their durations by route."""
    valid_fixes, tracks = load_valid_tracks(spark, data_dir)
    watch_areas = read_table(spark, data_dir, "watch_areas")
    return areas.aggregate_route_flows(
        areas.find_harbour_passages(valid_fixes, watch_areas, tracks)
    )
