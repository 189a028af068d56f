"""Data quality metrics for received fixes and their transmitters."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from keelgap.functions import clock, rules
from keelgap.operators import cleaning
from keelgap.operators.lookups import Lookup
from keelgap.operators.ranking import MIN_FIXES
from keelgap.operators.sequencing import Sequencer, arrival_order
from keelgap.settings import DEFAULTS, Settings
from keelgap.sources.tables import FIX_COLUMNS, REPORT_COLUMNS
from keelgap.storage.workspace import materialise

STAGES = ("loaded", "valid", "in_month", "in_area", "cleaned", "no_service", "moving")

# A fix is late if its timestamp trails a previously received fix by more than this many seconds.
LATE_SECONDS = 60

# Daily thresholds for flagging a shared MMSI: minimum jump count and maximum steps per jump.
SHARED_MIN_JUMPS = 10
SHARED_MAX_STEPS_PER_JUMP = 5


def count_by_stage(
    fixes: DataFrame, tracks: Sequencer, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the fixes and vessels remaining after each cleaning stage.

    Each fix is tagged with the last stage it reaches, so all stages are aggregated together.
    """
    out_of_scope_stage = (
        when(~rules.is_valid(), 1)
        .when(~rules.in_period(settings), 2)
        .when(~rules.in_area(settings.area), 3)
    )
    in_scope_stage = (
        when(cleaning.is_jump(settings), 4)
        .when(rules.is_service_craft(settings), 5)
        .when(rules.is_under_way(settings), 7)
        .otherwise(6)
    )
    out_of_scope = fixes.select("mmsi", out_of_scope_stage.alias("reached")).filter(
        "reached IS NOT NULL"
    )
    in_scope = cleaning.with_steps(
        cleaning.filter_in_scope(fixes, settings), tracks
    ).select("mmsi", in_scope_stage)
    stages = list(enumerate(STAGES, 1))
    per_vessel = (
        out_of_scope.union(in_scope)
        .groupBy("mmsi")
        .agg(
            *(
                expr(f"count_if(reached >= {stage_no}) AS {stage}")
                for stage_no, stage in stages
            )
        )
    )
    totals = ", ".join(
        f"{stage_no}, '{stage}', coalesce(sum({stage}), 0), count(if({stage} > 0, mmsi, NULL))"
        for stage_no, stage in stages
    )
    return per_vessel.selectExpr(
        f"stack({len(stages)}, {totals}) AS (stage_no, stage, n_fixes, n_vessels)"
    )


def deduplicate_receptions(fixes: DataFrame) -> DataFrame:
    """Deduplicate reports, keeping the lowest ``fix_id`` and counting receptions in ``n_copies``."""
    deduplicated = fixes.groupBy(*REPORT_COLUMNS).agg(
        expr("min(fix_id) AS fix_id"), expr("count(*) AS n_copies")
    )
    return deduplicated.select(*FIX_COLUMNS, "n_copies")


def compute_transmitter_quality(
    fixes: DataFrame, tracks: Sequencer, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count total rows and valid, repeated, late and position-jump fixes per MMSI."""
    received = arrival_order(fixes).with_running_max(
        cleaning.filter_valid(fixes), "newest", col("ts")
    )
    valid_flags = cleaning.with_steps(received, tracks).select(
        "mmsi",
        expr("true AS valid"),
        expr("dt_sec = 0 AS repeated"),
        (clock.seconds_between("ts", "newest") > LATE_SECONDS).alias("late"),
        cleaning.is_jump(settings).alias("jumps"),
    )
    invalid_fixes = (
        fixes.filter(~rules.is_valid()).filter("mmsi IS NOT NULL").select("mmsi")
    )
    counts = (expr(f"count_if({flag}) AS n_{flag}") for flag in valid_flags.columns[1:])
    return (
        valid_flags.unionByName(invalid_fixes, allowMissingColumns=True)
        .groupBy("mmsi")
        .agg(expr("count(*) AS n_rows"), *counts)
        .selectExpr("*", f"n_valid >= {MIN_FIXES} AS enough_fixes")
    )


def ghost_identities(valid_fixes: DataFrame, min_fixes: int = MIN_FIXES) -> DataFrame:
    """Find rare MMSIs whose fixes match an established vessel's on timestamp and position.

    The few fixes of rare MMSIs are materialised first, so that Spark knows their size and
    can join them without shuffling the remaining fixes.
    """
    join_keys = ["ts", "lat", "lon"]
    counts = valid_fixes.groupBy("mmsi").agg(expr("count(*) AS n_fixes"))
    rare_mmsis = Lookup(counts.filter(f"n_fixes < {min_fixes}"), "mmsi")
    ghost_candidates = materialise(
        rare_mmsis.join_to(valid_fixes)
        .groupBy(*join_keys, expr("mmsi AS ghost_mmsi"), "n_fixes")
        .agg(expr("count(*) AS n_here")),
        "echoes",
    )
    host_fixes = (
        valid_fixes.join(ghost_candidates, join_keys, "left_semi")
        .select(*join_keys, "mmsi")
        .distinct()
        .join(rare_mmsis.rows, "mmsi", "left_anti")
    )
    return (
        ghost_candidates.join(host_fixes, join_keys)
        .groupBy("ghost_mmsi", expr("mmsi AS host_mmsi"), "n_fixes")
        .agg(expr("sum(n_here) AS n_echoed"), expr("min(ts) AS first_ts"))
    )


def find_shared_identities(
    valid_fixes: DataFrame, tracks: Sequencer, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find days on which an MMSI has frequent position jumps, suggesting multiple transmitters."""
    steps = (
        cleaning.with_steps(valid_fixes, tracks)
        .withColumns({"day": clock.utc_day(), "jump": cleaning.is_jump(settings)})
        .filter(expr("dt_sec > 0") & (clock.utc_day("prev_ts") == col("day")))
    )
    return (
        steps.groupBy("mmsi", "day")
        .agg(
            expr("count(*) AS n_steps"),
            expr("count_if(jump) AS n_jumps"),
            expr("max(if(jump, step_km, NULL)) AS max_jump_km"),
        )
        .filter(
            f"n_jumps >= {SHARED_MIN_JUMPS} AND n_jumps * {SHARED_MAX_STEPS_PER_JUMP} >= n_steps"
        )
    )
