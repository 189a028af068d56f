"""Forecast a moving vessel's position five minutes ahead.

Dead reckoning is corrected using historical residuals for the same grid cell and course sector,
which capture effects such as bends in a lane or slowing for a harbour. Corrections are medians,
for robustness to outliers, and are shrunk towards zero where there are few samples.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr

from keelgap.functions import clock, geo, rules
from keelgap.learning import FIRST_TEST_DAY, TrainingResult
from keelgap.operators.density import MAP_CELL_KEYS
from keelgap.operators.lookups import Lookup
from keelgap.operators.event_tracks import fixes_around
from keelgap.storage.workspace import materialise

HORIZON_SECONDS = (300, 330)

_TRACK_COLUMNS = ("fix_id", "mmsi", "ts", "lat", "lon", "sog", "cog")
_SAMPLE_INTERVAL_SECONDS = 10 * clock.MINUTE
_CELLS_PER_DEGREE = 50
_SECTOR_DEG = 30
_CONTEXT_KEY = (*MAP_CELL_KEYS, "sector")
# Minimum sample count for a correction; at exactly this count it is shrunk by half.
_MIN_SAMPLES = 4


def build_forecast_samples(moving_fixes: DataFrame) -> DataFrame:
    """Sample one fix per vessel per ten minutes, labelled with its position ``horizon_sec`` later."""
    moving_fixes = materialise(moving_fixes.select(*_TRACK_COLUMNS), "moving")
    start_fixes = (
        moving_fixes.filter(rules.has_course())
        .groupBy("mmsi", clock.period_index("ts", _SAMPLE_INTERVAL_SECONDS))
        .agg(expr("min(struct(ts, fix_id, lat, lon, sog, cog)) AS start"))
        .selectExpr("mmsi", "start", "start.ts AS event_ts")
    )
    return (
        fixes_around(start_fixes, moving_fixes, *HORIZON_SECONDS)
        .groupBy("mmsi", "start")
        .agg(expr("min(struct(offset_sec, fix_id, lat, lon)) AS truth"))
        .selectExpr(
            "mmsi",
            "start.*",
            "int(truth.offset_sec) AS horizon_sec",
            "truth.lat AS true_lat",
            "truth.lon AS true_lon",
        )
    )


def train_and_forecast(
    moving_fixes: DataFrame, first_test_day: date = FIRST_TEST_DAY
) -> TrainingResult:
    """Train on samples ending before ``first_test_day``; forecast those starting on or after it."""
    samples = (
        materialise(build_forecast_samples(moving_fixes), "cases")
        .withColumns(rules.world_cell(_CELLS_PER_DEGREE) | geo.ground_velocity())
        .selectExpr(
            "*",
            f"int(cog / {_SECTOR_DEG}) AS sector",
            "v_east * horizon_sec AS east",
            "v_north * horizon_sec AS north",
        )
    )
    split_ts = clock.utc_midnight(first_test_day)
    end_ts = expr("timestamp_seconds(unix_seconds(ts) + horizon_sec)")
    corrections = _fit_corrections(samples.filter(end_ts < split_ts))
    pred_lat, pred_lon = geo.offset_position(
        "lat",
        "lon",
        "east * (1 + ahead) + north * aside",
        "north * (1 + ahead) - east * aside",
    )
    baseline_lat, baseline_lon = geo.offset_position("lat", "lon", "east", "north")
    predictions = (
        Lookup(corrections, *_CONTEXT_KEY)
        .join_to(samples.filter(col("ts") >= split_ts), "left")
        .fillna(0.0, ["ahead", "aside"])
        .withColumns({"pred_lat": pred_lat, "pred_lon": pred_lon})
        .withColumns({"held_lat": baseline_lat, "held_lon": baseline_lon})
    )
    error_metrics = (
        avg(
            geo.distance_m(f"{prefix}_lat", f"{prefix}_lon", "true_lat", "true_lon")
        ).alias(name)
        for prefix, name in (
            ("pred", "mean_error_m"),
            ("held", "mean_error_holding_on_m"),
        )
    )
    return TrainingResult(
        predictions.select("fix_id", "mmsi", "horizon_sec", "pred_lat", "pred_lon"),
        predictions.agg(expr("count(*) AS n_cases"), *error_metrics).first().asDict(),
    )


def _fit_corrections(samples: DataFrame) -> DataFrame:
    """Fit along-track (``ahead``) and cross-track (``aside``) corrections per cell and sector.

    Both are fractions of the dead-reckoning distance; ``aside`` is positive to starboard.
    """
    residuals = {
        "ahead": "(true_east * east + true_north * north) / (east * east + north * north) - 1",
        "aside": "(true_east * north - true_north * east) / (east * east + north * north)",
    }
    # Clamp to -2..2 and round to 0.001 so the exact median tracks at most 4,001 distinct values.
    medians = (
        expr(
            f"median(int(rint(least(greatest({residual}, -2), 2) * 1000))) / 1000 "
            f"* count(*) / (count(*) + {_MIN_SAMPLES}) AS {name}"
        )
        for name, residual in residuals.items()
    )
    return (
        samples.filter("sog > 0")
        .withColumns(
            {
                "true_east": geo.metres_east("lon", "true_lon", "lat"),
                "true_north": geo.metres_north("lat", "true_lat"),
            }
        )
        .groupBy(*_CONTEXT_KEY)
        .agg(expr("count(*) AS n_cases"), *medians)
        .filter(f"n_cases >= {_MIN_SAMPLES}")
    )
