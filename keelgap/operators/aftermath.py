"""Classify vessel behaviour after an encounter to distinguish collisions from close passes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, when

from keelgap.functions import clock, rules
from keelgap.functions.numbers import round_half_up
from keelgap.operators import cleaning
from keelgap.operators.contacts import PAIR_KEYS
from keelgap.operators.event_tracks import event_vessels, fixes_around
from keelgap.operators.lookups import Lookup
from keelgap.operators.sequencing import Sequencer
from keelgap.settings import DEFAULTS, Settings

# For this long after an event, a vessel may still report its old speed or transmit while sinking.
GRACE_SECONDS = clock.MINUTE
SLOWED_KNOTS = 2.0

_EVENT_VESSEL_KEY = (*PAIR_KEYS, "mmsi")


def classify_outcomes(
    ranked_events: DataFrame,
    valid_fixes: DataFrame,
    sequencer: Sequencer,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the ``outcome`` and median speeds before and after each event for both vessels.

    The outcome is the first that applies of 'silent' (no fix after the grace period), 'stopped',
    'unknown' (a speed is missing), 'slowed' and 'sailed_on'. Medians use one fix per second.
    """
    vessels = event_vessels(ranked_events, (*PAIR_KEYS, "event_rank"), "collision_ts")
    vessel_fixes = Lookup(vessels.select("mmsi").distinct(), "mmsi").join_to(
        valid_fixes
    )
    cleaned_fixes = vessel_fixes.withColumns(rules.clean_motion_columns(settings))
    speeds = cleaned_fixes.select("mmsi", "ts", "fix_id", "sog")
    last_seen = Lookup(speeds.groupBy("mmsi").agg(F.max("ts").alias("last_ts")), "mmsi")
    window_seconds = settings.track_seconds
    medians = (
        fixes_around(
            vessels,
            cleaning.deduplicate_per_second(speeds, sequencer),
            -window_seconds,
            window_seconds,
        )
        .groupBy(*_EVENT_VESSEL_KEY)
        .agg(
            expr("median(if(offset_sec < 0, sog, NULL)) AS sog_before"),
            expr(f"median(if(offset_sec > {GRACE_SECONDS}, sog, NULL)) AS sog_after"),
        )
    )
    outcome = (
        when(clock.seconds_between("event_ts", "last_ts") <= GRACE_SECONDS, "silent")
        .when(col("sog_after") < settings.min_knots, "stopped")
        .when(isnull("sog_before") | isnull("sog_after"), "unknown")
        .when(round_half_up("sog_before - sog_after", 2) >= SLOWED_KNOTS, "slowed")
        .otherwise("sailed_on")
    )
    return last_seen.join_to(
        vessels.join(medians, list(_EVENT_VESSEL_KEY), "left")
    ).select(
        *_EVENT_VESSEL_KEY,
        "event_rank",
        col("event_ts").alias("collision_ts"),
        "last_ts",
        "sog_before",
        "sog_after",
        outcome.alias("outcome"),
    )
