"""Queries for each detection stage, from moving fixes to the likeliest collisions."""

from pyspark.sql import DataFrame, SparkSession

from keelgap.operators import contacts, density, grid, naming, pairing, scoring, silence
from keelgap.operators.contacts import MOMENT_KEYS, PAIR_KEYS
from keelgap.plans.detection import EVENT_VALUE_COLUMNS
from keelgap.plans.publication import write_events
from keelgap.queries.inputs import build_default_detection
from keelgap.storage.workspace import new_folder

_FIX_IDS = ("fix_id_a", "fix_id_b")
_CONTACT_COLUMNS = (
    *MOMENT_KEYS,
    *_FIX_IDS,
    "lat_a",
    "lon_a",
    "lat_b",
    "lon_b",
    "dist_m",
)


def fix_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each moving fix's speed and course deltas, report interval and last-signal flag."""
    return build_default_detection(spark, data_dir).history.select(
        "fix_id",
        "mmsi",
        "ts",
        "delta_sog",
        "delta_cog",
        "report_interval_sec",
        "is_last_signal",
    )


def last_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's final moving fix, which receives the last-signal bonus."""
    return silence.get_last_signals(build_default_detection(spark, data_dir).moving)


def space_time_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each moving fix to a one-minute bucket and a reporting grid cell."""
    bucketed = density.with_bucket(build_default_detection(spark, data_dir).moving)
    return bucketed.select("fix_id", "mmsi", *density.BUCKET_KEYS)


def neighbour_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid cells each moving fix is replicated to; two fixes in range always share one."""
    detection = build_default_detection(spark, data_dir)
    fix_cells = pairing.place(detection.moving, detection.settings.contact)
    return fix_cells.selectExpr("fix_id", "mmsi", f"{grid.CELL} AS search_cell")


def proximity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated contacts where two moving vessels were within 150 m and 30 seconds."""
    return (
        build_default_detection(spark, data_dir)
        .moments()
        .select(*_CONTACT_COLUMNS, "dt_sec")
    )


def dedupe_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fix pairs merged into each deduplicated contact."""
    detection = build_default_detection(spark, data_dir)
    return contacts.aggregate_contacts_by_moment(detection.moving, detection.tracks)


def scored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deduplicated contact with its danger score and the five score components."""
    scored = build_default_detection(spark, data_dir).scored
    return scored.select(
        *MOMENT_KEYS, *_FIX_IDS, "dist_m", *scoring.SCORE_COMPONENTS, "danger_score"
    )


def danger_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deduplicated contact as a map event with time, location, distance and score."""
    return build_default_detection(spark, data_dir).scored.select(
        *MOMENT_KEYS, *EVENT_VALUE_COLUMNS
    )


def best_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two fixes at each vessel pair's closest approach."""
    return (
        build_default_detection(spark, data_dir)
        .closest_passes()
        .select(*_CONTACT_COLUMNS)
    )


def score_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five score components at each vessel pair's closest approach."""
    events = build_default_detection(spark, data_dir).events()
    return events.select(
        *PAIR_KEYS, "dist_m", *scoring.SCORE_COMPONENTS, "danger_score"
    )


def ranked_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all moving vessel pairs that came within range by the score of their closest approach."""
    ranked = build_default_detection(spark, data_dir).ranked()
    return ranked.select(*PAIR_KEYS, "event_rank", *_FIX_IDS, *EVENT_VALUE_COLUMNS)


def resolve_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first reported name for each vessel."""
    return naming.get_first_reported_names(
        build_default_detection(spark, data_dir).cleaned
    )


def top_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the five likeliest collisions with vessel names, time and location."""
    events = build_default_detection(spark, data_dir).top_events()
    return write_events(events, output_dir or new_folder(spark, "top_events")).orderBy(
        "event_rank"
    )


def top_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the likeliest collision with both vessels, time, location and score."""
    top_ranked = (
        build_default_detection(spark, data_dir).top_events().filter("event_rank = 1")
    )
    return top_ranked.fillna(naming.UNKNOWN_NAME).drop("event_rank")
