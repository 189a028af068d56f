"""Per-vessel movement analysis: stops, distance sailed, resampled positions and manoeuvres."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, expr, unix_seconds

from keelgap.functions import clock, geo, rules, sql
from keelgap.functions.numbers import round_half_up
from keelgap.operators import cleaning, spans
from keelgap.operators.scoring import HARD_TURN_DEG, SPEED_CHANGE_KNOTS
from keelgap.operators.sequencing import Sequencer
from keelgap.settings import DEFAULTS, Settings

# Movement is not inferred across a longer gap between consecutive fixes.
MAX_STEP_SECONDS = 10 * clock.MINUTE
MAX_STOP_GAP_SECONDS = 15 * clock.MINUTE
MIN_STOP_SECONDS = 30 * clock.MINUTE
MANOEUVRE_SECONDS = clock.MINUTE


def find_stops(
    valid_fixes: DataFrame, sequencer: Sequencer, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each vessel's stationary periods of at least 30 minutes, with their start positions."""
    deduplicated_fixes = cleaning.deduplicate_per_second(
        valid_fixes.filter("sog IS NOT NULL"), sequencer
    )
    sequenced_fixes = sequencer.with_neighbours(
        deduplicated_fixes, previous=("ts", "sog")
    )
    stationary_fixes = sequenced_fixes.filter(rules.is_stationary(settings))
    continues_stop = (col("prev_sog") < settings.min_knots) & (
        clock.seconds_between("prev_ts", "ts") <= MAX_STOP_GAP_SECONDS
    )
    start_position_aggs = (
        expr(f"min_by({axis}, ts) AS {axis}") for axis in ("lat", "lon")
    )
    return spans.aggregate_runs(
        stationary_fixes, sequencer, continues_stop, *start_position_aggs
    ).filter(clock.seconds_between("start_ts", "end_ts") >= MIN_STOP_SECONDS)


def daily_distance(
    valid_fixes: DataFrame, sequencer: Sequencer, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum distance and time sailed per vessel and UTC day, excluding jumps, gaps and drift at rest."""
    steps = cleaning.with_steps(
        cleaning.deduplicate_per_second(valid_fixes, sequencer), sequencer
    )
    is_underway = expr(f"dt_sec <= {MAX_STEP_SECONDS}") & ~rules.is_stationary(settings)
    return (
        steps.filter(is_underway & ~cleaning.is_jump(settings))
        .groupBy("mmsi", clock.utc_day().alias("day"))
        .agg(
            expr("count(*) AS n_steps"),
            expr(f"sum(step_km) / {sql(geo.KM_PER_NM)} AS distance_nm"),
            expr("sum(dt_sec) AS underway_sec"),
        )
    )


def resample(fixes: DataFrame, sequencer: Sequencer) -> DataFrame:
    """Resample each vessel's position to whole minutes, interpolating linearly across short gaps."""
    sequenced_fixes = sequencer.with_neighbours(
        cleaning.deduplicate_per_second(fixes, sequencer), previous=("ts", "lat", "lon")
    ).selectExpr("*", "unix_seconds(ts) AS t", "unix_seconds(prev_ts) AS prev_t")
    # Each fix emits the whole minutes in (prev_t, t], or at most t itself after a long gap.
    interval_start = f"if(t - prev_t <= {MAX_STEP_SECONDS}, prev_t + 1, t)"
    minute_rows = (
        sequenced_fixes.selectExpr(
            "*", f"ceil({interval_start} / 60) * 60 AS first_minute"
        )
        .filter("first_minute <= t")
        .selectExpr("*", "explode(sequence(first_minute, t, 60)) AS minute")
    )
    # Fraction of the step remaining: 0 at the fix itself, null for a vessel's first fix.
    remaining_fraction = "(t - minute) / (t - prev_t)"
    return minute_rows.withColumn(
        "eastward", geo.wrap_longitude("lon - prev_lon")
    ).select(
        "mmsi",
        expr("timestamp_seconds(minute) AS minute_ts"),
        expr(f"lat - coalesce((lat - prev_lat) * {remaining_fraction}, 0) AS lat"),
        geo.wrap_longitude(f"lon - coalesce(eastward * {remaining_fraction}, 0)").alias(
            "lon"
        ),
        expr("minute != t AS interpolated"),
    )


def sharp_manoeuvres(moving_fixes: DataFrame, sequencer: Sequencer) -> DataFrame:
    """Find fixes where a vessel decelerated or turned sharply within the preceding minute."""
    deduplicated_fixes = cleaning.deduplicate_per_second(
        moving_fixes.filter(rules.has_course()), sequencer
    )
    # Partition by day (at most 86,400 fixes), replicating each day's last minute into the next.
    days = explode(clock.overlapping_periods("ts", 0, MANOEUVRE_SECONDS, clock.DAY))
    trailing_window = (
        Window.partitionBy("mmsi", "day_no")
        .orderBy(unix_seconds("ts"))
        .rangeBetween(-MANOEUVRE_SECONDS, 0)
    )
    rolling_columns = {
        "slowed": F.max("sog").over(trailing_window) - col("sog"),
        "courses": collect_list("cog").over(trailing_window),
    }
    # Unless the courses wrap around north, the largest turn is from their minimum or maximum.
    max_turn_expr = """if(array_max(courses) - array_min(courses) <= 180,
        greatest(array_max(courses) - cog, cog - array_min(courses)),
        array_max(transform(courses, other -> least(abs(other - cog), 360 - abs(other - cog)))))"""
    return (
        deduplicated_fixes.withColumn("day_no", days)
        # Vessels that report frequently cost more per fix, so distribute their days across tasks.
        .repartition("mmsi", "day_no")
        .withColumns(rolling_columns)
        .filter(clock.period_index("ts", clock.DAY) == col("day_no"))
        # The generator blocks pushdown of the filter below, which would repeat the array work.
        .selectExpr("*", f"stack(1, {max_turn_expr}) AS turned")
        .select(
            "fix_id",
            "mmsi",
            "ts",
            round_half_up("slowed", 2).alias("speed_drop"),
            round_half_up("turned", 2).alias("turn_deg"),
        )
        .filter(f"speed_drop >= {SPEED_CHANGE_KNOTS} OR turn_deg > {HARD_TURN_DEG}")
    )
