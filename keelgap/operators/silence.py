"""Detect reporting gaps and classify each vessel's last signal."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from keelgap.functions import rules
from keelgap.operators import cleaning
from keelgap.operators.lookups import Lookup
from keelgap.operators.scoring import SPARSE_SECONDS
from keelgap.operators.sequencing import Sequencer
from keelgap.settings import DEFAULTS, Settings


def reporting_gaps(
    valid_fixes: DataFrame,
    tracks: Sequencer,
    threshold_seconds: int = SPARSE_SECONDS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find long reporting gaps of vessels under way, with start position and displacement."""
    return (
        cleaning.with_steps(valid_fixes, tracks, "sog")
        .filter(
            expr(f"dt_sec > {threshold_seconds}")
            & rules.is_under_way(settings, "prev_sog")
        )
        .selectExpr(
            "mmsi",
            "prev_ts AS gap_start",
            "ts AS gap_end",
            "dt_sec AS gap_sec",
            "prev_lat AS lat",
            "prev_lon AS lon",
            "step_km AS dist_km",
        )
    )


def get_last_signals(moving_fixes: DataFrame) -> DataFrame:
    """Return the latest moving fix for each vessel."""
    latest = moving_fixes.groupBy("mmsi").agg(
        expr("max(struct(ts, fix_id, lat, lon, sog)) AS last")
    )
    return latest.select(
        "mmsi", "last.fix_id", "last.ts", "last.lat", "last.lon", "last.sog"
    )


def last_signal_causes(
    moving_fixes: DataFrame, valid_fixes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each vessel's latest moving fix, with ``next_ts`` and ``cause`` from its next valid fix.

    Only the ``cause`` 'silent' is the signal loss that the danger score is intended to capture.
    """
    signals = get_last_signals(moving_fixes).selectExpr(
        "mmsi", "struct(* EXCEPT (mmsi)) AS last"
    )
    signal_lookup = Lookup(signals, "mmsi")
    cause = (
        when(rules.after_period(settings), "month_end")
        .when(~rules.in_area(settings.area), "left_area")
        .when(rules.is_stationary(settings), "slowed")
        .otherwise("other")
    )
    next_fixes = (
        signal_lookup.join_to(valid_fixes)
        .filter("ts > last.ts")
        .withColumn("cause", cause)
        .groupBy("mmsi")
        .agg(expr("min(struct(ts, fix_id, cause)) AS next"))
    )
    return signal_lookup.rows.join(next_fixes, "mmsi", "left").selectExpr(
        "mmsi",
        "last.*",
        "next.ts AS next_ts",
        "coalesce(next.cause, 'silent') AS cause",
    )
