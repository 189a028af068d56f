"""Classify close-call incidents as collisions using the verdicts on earlier incidents as labels."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from keelgap.functions import clock, geo, rules
from keelgap.learning import FIRST_TEST_DAY, TrainingResult
from keelgap.learning.training import RandomForest
from keelgap.operators.event_tracks import fixes_around
from keelgap.operators.incidents import explode_incident_vessels
from keelgap.operators.pairing import find_close_pairs
from keelgap.settings import Reach
from keelgap.storage.workspace import materialise

# Incident timestamps can be off by two minutes, so both phases exclude a buffer around them.
_BEFORE_INCIDENT = "offset_sec < -150"
_AFTER_INCIDENT = "offset_sec > 150"
_WINDOW_SECONDS = 8 * clock.MINUTE
_ENCOUNTER_TOLERANCE = Reach(metres=300.0, seconds=30)

# Feature names and their defaults for incidents whose vessels reported no fixes.
_FEATURE_DEFAULTS = {
    "min_dist_m": _ENCOUNTER_TOLERANCE.metres,
    "n_heard": 0.0,
    "n_fell_silent": 0.0,
    "most_slowed": 0.0,
    "least_slowed": 0.0,
    "most_slowed_share": 0.0,
    "most_turned": 0.0,
    "least_turned": 0.0,
    "speed_range": 0.0,
}


def classify_incidents(
    incidents: DataFrame, valid_fixes: DataFrame, first_test_day: date = FIRST_TEST_DAY
) -> TrainingResult:
    """Train on reviewed incidents before the test day; predict ``p_collision`` from that day on."""
    features = materialise(
        build_incident_features(incidents, valid_fixes), "incident_features"
    )
    in_train_period = col("ts") < clock.utc_midnight(first_test_day)
    train_df = features.filter(in_train_period).filter("collided IS NOT NULL")
    labelled = train_df.selectExpr("*", "string(collided) AS label")
    forest = RandomForest(labelled, "incident_id", _FEATURE_DEFAULTS, "label", depth=4)
    probability_expr = (
        f"chances[{forest.labels.index('true')}]" if "true" in forest.labels else "0D"
    )
    scored = materialise(
        forest.with_chances(features.filter(~in_train_period)).selectExpr(
            "incident_id", f"round({probability_expr}, 5) AS p_collision", "collided"
        ),
        "verdicts",
    )
    return TrainingResult(scored.drop("collided"), _evaluate_roc_auc(scored))


def build_incident_features(incidents: DataFrame, valid_fixes: DataFrame) -> DataFrame:
    """Build per-incident features: minimum distance, speed and course changes, and signal loss."""
    first_fix_aggs = (
        expr(f"min_by({name}, fix_id) AS {name}")
        for name in ("lat", "lon", "sog", "cog")
    )
    incident_fixes = materialise(
        fixes_around(
            explode_incident_vessels(incidents),
            valid_fixes,
            -_WINDOW_SECONDS,
            _WINDOW_SECONDS,
        )
        .withColumns(rules.clean_motion_columns())
        .groupBy("incident_id", "mmsi", "ts", "offset_sec")
        .agg(*first_fix_aggs),
        "incident_fixes",
    )
    encounter_fixes = incident_fixes.filter(
        f"abs(offset_sec) <= {_WINDOW_SECONDS // 2}"
    )
    min_distances = (
        find_close_pairs(
            encounter_fixes.drop("offset_sec", "sog", "cog"),
            _ENCOUNTER_TOLERANCE,
            same=["incident_id"],
        )
        .groupBy("incident_id")
        .agg(expr("min(dist_m) AS min_dist_m"))
    )
    feature_exprs = (
        f"round(coalesce(double({name}), {default}D), 3) AS {name}"
        for name, default in _FEATURE_DEFAULTS.items()
    )
    return (
        incidents.join(_build_reaction_features(incident_fixes), "incident_id", "left")
        .join(min_distances, "incident_id", "left")
        .selectExpr(
            "incident_id", "ts", "verdict = 'collision' AS collided", *feature_exprs
        )
    )


def _build_reaction_features(incident_fixes: DataFrame) -> DataFrame:
    phase_aggs = []
    for phase, condition in (("before", _BEFORE_INCIDENT), ("after", _AFTER_INCIDENT)):
        # Round to whole numbers so the sums do not depend on row order.
        east = f"sum(rint(sin(radians(cog)) * 1000)) FILTER (WHERE {condition})"
        north = f"sum(rint(cos(radians(cog)) * 1000)) FILTER (WHERE {condition})"
        phase_aggs += [
            expr(f"any({condition}) AS heard_{phase}"),
            expr(f"avg(rint(sog * 10)) FILTER (WHERE {condition}) / 10 AS sog_{phase}"),
            expr(f"degrees(atan2({east}, {north})) AS cog_{phase}"),
        ]
    return (
        incident_fixes.groupBy("incident_id", "mmsi")
        .agg(*phase_aggs, expr("max(sog) - min(sog) AS speed_range"))
        .withColumns(
            {
                "slowed": expr("sog_before - sog_after"),
                "turned": geo.angle_between("cog_before", "cog_after"),
            }
        )
        .groupBy("incident_id")
        .agg(
            expr("count(*) AS n_heard"),
            expr("count_if(NOT heard_after) AS n_fell_silent"),
            expr("max(slowed) AS most_slowed"),
            expr("min(slowed) AS least_slowed"),
            expr("max(slowed / (sog_before + 1)) AS most_slowed_share"),
            expr("max(turned) AS most_turned"),
            expr("min(turned) AS least_turned"),
            expr("max(speed_range) AS speed_range"),
        )
    )


def _evaluate_roc_auc(scored: DataFrame) -> dict[str, float | None]:
    """Compute ROC AUC on the reviewed rows from class counts per rounded probability."""
    cumulative_negatives = F.sum("others").over(Window.orderBy("p_collision"))
    return (
        scored.groupBy("p_collision")
        .agg(
            expr("count_if(collided) AS collisions"),
            expr("count_if(NOT collided) AS others"),
        )
        .withColumn("beaten", cumulative_negatives - expr("others / 2"))
        .selectExpr(
            "sum(collisions) AS n_collisions",
            "sum(others) AS n_others",
            "try_divide(sum(collisions * beaten), 1D * sum(collisions) * sum(others)) AS roc_auc",
        )
        .first()
        .asDict()
    )
