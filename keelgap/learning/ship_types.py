"""Classify vessel types from movement features."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, get, lit

from keelgap.functions import clock, geo, rules
from keelgap.learning import TrainingResult
from keelgap.learning.training import RandomForest
from keelgap.operators import naming
from keelgap.operators.sequencing import Sequencer
from keelgap.storage.workspace import materialise

# Vessels whose MMSI is divisible by this value are held out to measure accuracy.
HOLDOUT_MODULUS = 5

_SPEED_BIN_EDGES = (0, 1, 4, 7, 10, 13, 16, 20, 26, 46)
_CONTINUOUS_MOTION_FILTER = "FILTER (WHERE under_way AND gap > 0 AND gap <= 180)"

# Round to integers before averaging so the sums do not depend on row order.
_FEATURES = {
    "mean_speed": "avg(rint(sog * 10)) FILTER (WHERE under_way)",
    "speed_spread": (
        "avg(pow(rint(sog * 10), 2)) FILTER (WHERE under_way) "
        "- pow(avg(rint(sog * 10)) FILTER (WHERE under_way), 2)"
    ),
    "top_speed": "max(sog)",
    "speed_change": f"avg(rint(abs(sog - prev_sog) * 10)) {_CONTINUOUS_MOTION_FILTER}",
    "turning": f"avg(rint(turn * 10)) {_CONTINUOUS_MOTION_FILTER}",
    "report_gap": f"avg(gap) {_CONTINUOUS_MOTION_FILTER}",
    "straightness": (
        "hypot(avg(rint(sin(radians(cog)) * 100)) FILTER (WHERE under_way), "
        "avg(rint(cos(radians(cog)) * 100)) FILTER (WHERE under_way))"
    ),
    "mean_lat": "avg(rint(lat * 100))",
    "mean_lon": "avg(rint(lon * 100))",
    "by_day": f"avg(int(pmod(unix_seconds(ts) div {clock.HOUR}, 24) BETWEEN 7 AND 16))",
    "n_fixes": "count(*)",
    **{
        f"share_from_{low}": f"avg(int(sog >= {low} AND sog < {high}))"
        for low, high in pairwise(_SPEED_BIN_EDGES)
    },
}


def build_movement_features(valid_fixes: DataFrame, sequencer: Sequencer) -> DataFrame:
    """Aggregate speed, course, location and time features per vessel, filling nulls with -1."""
    cleaned_fixes = valid_fixes.withColumns(rules.clean_motion_columns())
    return (
        sequencer.with_neighbours(cleaned_fixes, previous=("ts", "sog", "cog"))
        .withColumns(
            {
                "under_way": rules.is_under_way(),
                "gap": clock.seconds_between("prev_ts", "ts"),
                "turn": geo.angle_between("prev_cog", "cog"),
            }
        )
        .groupBy("mmsi")
        .agg(
            *(
                F.expr(f"coalesce(double({expr}), -1) AS {name}")
                for name, expr in _FEATURES.items()
            )
        )
    )


def classify_ship_types(valid_fixes: DataFrame, sequencer: Sequencer) -> TrainingResult:
    """Return each vessel's ``predicted_type`` alongside its reported ``known_type``, if any."""
    vessel_features = materialise(
        build_movement_features(valid_fixes, sequencer)
        .join(
            naming.get_most_frequent_types(valid_fixes).toDF("mmsi", "known_type"),
            "mmsi",
            "left",
        )
        .selectExpr("*", f"mmsi % {HOLDOUT_MODULUS} = 0 AS held_out"),
        "vessel_features",
    )
    train_df = vessel_features.filter("known_type IS NOT NULL AND NOT held_out")
    model = RandomForest(train_df, "mmsi", _FEATURES, "known_type", depth=8)
    predicted_index = F.expr("int(array_position(chances, array_max(chances))) - 1")
    predictions = model.with_chances(vessel_features).select(
        "mmsi",
        "known_type",
        "held_out",
        get(lit(model.labels).cast("array<string>"), predicted_index).alias(
            "predicted_type"
        ),
    )
    majority_class = max(model.labels, key=model.label_counts.get, default=None)
    metrics = predictions.filter("known_type IS NOT NULL AND held_out").agg(
        F.expr("count(*) AS n_held_out"),
        F.expr("avg(int(known_type = predicted_type)) AS accuracy"),
        avg((col("known_type") == majority_class).cast("int")).alias(
            "accuracy_of_commonest"
        ),
    )
    return TrainingResult(predictions, metrics.first().asDict())
