"""Queries that rank, summarise and explain the detected encounters."""

from pyspark.sql import DataFrame, SparkSession

from keelgap.functions import clock
from keelgap.operators import (
    aftermath,
    contacts,
    density,
    encounters,
    geometry,
    ranking,
    voyages,
)
from keelgap.operators.contacts import PAIR_KEYS
from keelgap.queries.inputs import build_default_detection, load_valid_tracks
from keelgap.settings import DEFAULTS
from keelgap.sources.tables import read_table

_EVENT_COLUMNS = ("collision_ts", "dist_m", "danger_score")


def daily_top_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most dangerous encounters per UTC day."""
    contacts_df = (
        build_default_detection(spark, data_dir)
        .contacts(["signs"])
        .withColumn("day", clock.utc_day("least(ts_a, ts_b)"))
    )
    events_df = contacts.to_scored_events(
        contacts.select_closest_contacts(contacts_df, per=("day", *PAIR_KEYS))
    )
    top_events_df = ranking.top_n_per_group(
        events_df, ["day"], DEFAULTS.top_n, "day_rank"
    )
    return top_events_df.select("day", "day_rank", *PAIR_KEYS, *_EVENT_COLUMNS)


def verify_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each vessel's outcome after an encounter: silent, stopped, slowed or sailed on."""
    ranked_df = build_default_detection(spark, data_dir).ranked()
    return aftermath.classify_outcomes(ranked_df, *load_valid_tracks(spark, data_dir))


def established_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank encounters, excluding vessels with fewer than ten fixes (mostly relay noise)."""
    detection = build_default_detection(spark, data_dir)
    return ranking.filter_established(detection.ranked(), detection.cleaned).select(
        *PAIR_KEYS,
        "established_rank",
        "event_rank",
        "n_fixes_a",
        "n_fixes_b",
        *_EVENT_COLUMNS
    )


def score_profile_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most dangerous encounters for each scoring profile."""
    profiles_df = read_table(spark, data_dir, "score_profiles")
    ranked_df = build_default_detection(spark, data_dir).ranked()
    return ranking.top_n_per_profile(ranked_df, profiles_df, DEFAULTS.top_n).select(
        "profile_id",
        "profile_rank",
        *PAIR_KEYS,
        "profile_score",
        "dist_m",
        "event_rank"
    )


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters at different distance and time thresholds."""
    detection = build_default_detection(spark, data_dir)
    return encounters.compute_threshold_sensitivity(detection.moving, detection.tracks)


def encounter_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each pair's contacts into episodes, flagging long, steady ones as escorts."""
    return encounters.find_episodes(build_default_detection(spark, data_dir).scored)


def vessel_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each vessel's encounters relative to its time under way."""
    detection = build_default_detection(spark, data_dir)
    return encounters.build_risk_profiles(detection.events(), detection.history)


def encounter_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find encounter hotspots, normalised by local traffic volume."""
    detection = build_default_detection(spark, data_dir)
    return density.find_hotspots(detection.events(), detection.moving)


def ship_type_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate encounter counts and danger scores by pair of ship types."""
    detection = build_default_detection(spark, data_dir)
    return encounters.aggregate_by_ship_types(detection.events(), detection.cleaned)


def encounter_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the vessel encounter graph, such as flotillas."""
    return encounters.find_encounter_groups(
        build_default_detection(spark, data_dir).events()
    )


def encounter_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each encounter as head-on, crossing or same-way and compute the relative speed."""
    events_df = build_default_detection(spark, data_dir).events(carry=["sog", "cog"])
    return geometry.with_situation(events_df).select(
        *PAIR_KEYS, "angle_deg", "situation", "relative_knots", "danger_score"
    )


def hull_clearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hull clearance at each closest approach from the reported ship dimensions."""
    reports_df = read_table(spark, data_dir, "static_reports")
    register_df = voyages.drop_attribute_dates(
        voyages.get_latest_dated_attributes(reports_df)
    )
    events_df = build_default_detection(spark, data_dir).events(carry=["cog"])
    return geometry.with_clearance(events_df, register_df).select(
        *PAIR_KEYS, "dist_m", "clearance_m"
    )
