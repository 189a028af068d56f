"""Interpolated and predicted closest point of approach (CPA) between vessels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from keelgap.functions import clock, geo, rules, sql
from keelgap.functions.numbers import to_millimetres, round_half_up
from keelgap.operators import cleaning, grid
from keelgap.operators.contacts import PAIR_KEYS, salt_dense_cells
from keelgap.operators.pairing import find_close_pairs, join_tiles, explode_to_tiles
from keelgap.operators.sequencing import Sequencer
from keelgap.settings import DEFAULTS, Reach

MAX_LEG_SECONDS = clock.MINUTE
SEARCH_RADIUS_M = geo.METRES_PER_NM
WARNING_SECONDS = 10 * clock.MINUTE

_LEG_COLUMNS = ("mmsi", "t0", "t1", "lat0", "lon0", "lat_rate", "lon_rate")
_LEG_CELL_M = 1500.0
_LEG_CELL_SECONDS = 4 * MAX_LEG_SECONDS

# Candidates are selected by spherical distance and filtered by planar distance. This margin covers
# the difference over a few kilometres, up to 89 degrees of latitude.
_PROJECTION_MARGIN = 1.05


def interpolate_closest_approach(
    moving_fixes: DataFrame,
    sequencer: Sequencer,
    max_distance_m: float = DEFAULTS.contact.metres,
) -> DataFrame:
    """Return each pair's minimum simultaneous distance, interpolating linearly between fixes."""
    legs, salt = salt_dense_cells(_build_legs(moving_fixes, sequencer), sequencer)
    tiled_legs = explode_to_tiles(
        _assign_legs_to_grid(legs, max_distance_m), salt=salt, tasks=sequencer.tasks
    )
    overlapping_legs = join_tiles(
        tiled_legs, "t0_a <= t1_b AND t0_b <= t1_a"
    ).selectExpr("*", "greatest(t0_a, t0_b) AS since", "least(t1_a, t1_b) AS until")

    def start_coordinates_sql(axis: str) -> list[str]:
        return [
            f"{axis}0_{side} + {axis}_rate_{side} * (since - t0_{side})"
            for side in "ab"
        ]

    relative_motion = overlapping_legs.withColumns(
        {
            "east": geo.metres_east(*start_coordinates_sql("lon"), "lat0_a"),
            "north": geo.metres_north(*start_coordinates_sql("lat")),
            "v_east": geo.metres_east("lon_rate_a", "lon_rate_b", "lat0_a"),
            "v_north": geo.metres_north("lat_rate_a", "lat_rate_b"),
        }
    )
    return (
        _with_tcpa(relative_motion)
        .selectExpr("*", "least(greatest(tcpa_sec, 0), until - since) AS wait")
        .groupBy(*PAIR_KEYS)
        .agg(expr(f"min({_distance_after_sql('wait')}) AS min_dist_m"))
        .filter(f"min_dist_m <= {sql(max_distance_m)}")
        .withColumn("min_dist_m", round_half_up("min_dist_m", 3))
    )


def _build_legs(moving_fixes: DataFrame, sequencer: Sequencer) -> DataFrame:
    steps = cleaning.with_steps(
        cleaning.deduplicate_per_second(moving_fixes, sequencer), sequencer
    )
    return (
        steps.filter(f"dt_sec <= {MAX_LEG_SECONDS}")
        .withColumn("eastward", geo.wrap_longitude("lon - prev_lon"))
        .selectExpr(
            "mmsi",
            "unix_seconds(prev_ts) AS t0",
            "unix_seconds(ts) AS t1",
            "prev_lat AS lat0",
            "prev_lon AS lon0",
            "(lat - prev_lat) / dt_sec AS lat_rate",
            "eastward / dt_sec AS lon_rate",
            "step_km",
        )
    )


def _assign_legs_to_grid(legs: DataFrame, max_distance_m: float) -> DataFrame:
    """Assign legs to cells in segments of at most one cell, limiting the fan-out of long legs."""
    segments = legs.selectExpr(
        *_LEG_COLUMNS, f"int(step_km * 1000 / {sql(_LEG_CELL_M)}) + 1 AS n_pieces"
    ).selectExpr("*", "explode(sequence(0, n_pieces - 1)) AS _piece")
    extent_columns = {}
    for endpoint in (0, 1):
        elapsed = f"(t1 - t0) * (_piece + {endpoint}) / n_pieces"
        extent_columns[f"t_{endpoint}"] = expr(f"t0 + {elapsed}")
        extent_columns |= geo.to_cartesian(
            f"lat0 + lat_rate * {elapsed}",
            f"lon0 + lon_rate * {elapsed}",
            suffix=f"_{endpoint}",
        )
    # Buffer each leg by half the distance threshold, plus a metre for curvature, plus the amount
    # by which the planar projection at its start underestimates distances further along it.
    projection_error = (
        "radians(abs(lat_rate) * (t1 - t0)) / greatest(cos(radians(lat0)), 0.01D)"
    )
    extent_columns["margin"] = expr(
        f"{sql(max_distance_m)} * (0.5D + {projection_error}) + 1"
    )
    extents = [
        grid.Extent(
            f"least({endpoints}) - margin",
            f"greatest({endpoints}) + margin",
            _LEG_CELL_M,
        )
        for endpoints in ("x_0, x_1", "y_0, y_1", "z_0, z_1")
    ]
    extents.append(grid.Extent("t_0", "t_1", _LEG_CELL_SECONDS))
    segment_cells = grid.explode_to_cells(segments.withColumns(extent_columns), extents)
    return segment_cells.select(*_LEG_COLUMNS, "_piece", grid.CELL, grid.LATER_AXES)


def predict_closest_approach(
    moving_fixes: DataFrame,
    sequencer: Sequencer,
    max_distance_m: float = DEFAULTS.contact.metres,
) -> DataFrame:
    """For each minute, find nearby vessel pairs predicted to pass within ``max_distance_m``.

    Assumes constant course and speed. ``range_m`` is the distance at the end of the minute,
    ``tcpa_sec`` the time from then to the CPA, and ``dcpa_m`` the distance at the CPA.
    """
    latest_fixes = get_latest_fix_per_minute(
        moving_fixes.filter(rules.has_course()), sequencer
    ).withColumns(
        geo.ground_velocity()
        | {"left": clock.MINUTE - clock.seconds_between("minute_ts", "ts")}
    )
    lat, lon = geo.offset_position("lat", "lon", "v_east * left", "v_north * left")
    extrapolated = latest_fixes.withColumns(
        {"ahead_lat": lat, "ahead_lon": lon}
    ).selectExpr(
        "mmsi",
        "minute_ts AS ts",
        "ahead_lat AS lat",
        "ahead_lon AS lon",
        "lat AS fix_lat",
        "lon AS fix_lon",
        "v_east",
        "v_north",
        "left",
    )
    east_offset = geo.metres_east(
        "fix_lon_a", "fix_lon_b", "(fix_lat_a + fix_lat_b) / 2"
    )
    north_offset = geo.metres_north("fix_lat_a", "fix_lat_b")
    extrapolated, salt = salt_dense_cells(extrapolated, sequencer)
    search_reach = Reach(SEARCH_RADIUS_M * _PROJECTION_MARGIN, 0)
    relative_motion = find_close_pairs(
        extrapolated, search_reach, salt=salt, tasks=sequencer.tasks
    ).withColumns(
        {
            "east": east_offset + expr("v_east_b * left_b - v_east_a * left_a"),
            "north": north_offset + expr("v_north_b * left_b - v_north_a * left_a"),
            "v_east": expr("v_east_b - v_east_a"),
            "v_north": expr("v_north_b - v_north_a"),
        }
    )
    metric_columns = ("range_m", "tcpa_sec", "dcpa_m")
    return (
        _with_tcpa(relative_motion)
        # The stack() generator blocks pushdown of the filter and its expressions into the join.
        .selectExpr(
            "ts_a AS minute_ts",
            *PAIR_KEYS,
            f"stack(1, {_distance_after_sql('0')}, tcpa_sec, {_distance_after_sql('tcpa_sec')}) "
            f"AS ({', '.join(metric_columns)})",
        )
        .filter(
            f"range_m <= {sql(SEARCH_RADIUS_M)} AND tcpa_sec > 0 AND tcpa_sec <= {WARNING_SECONDS} "
            f"AND dcpa_m <= {sql(max_distance_m)}"
        )
        .withColumns({name: round_half_up(name, 3) for name in metric_columns})
    )


def _with_tcpa(relative_motion: DataFrame) -> DataFrame:
    """Add ``tcpa_sec``, the time to the CPA; null if the relative velocity is 0."""
    numerator = "-(east * v_east + north * v_north)"
    return relative_motion.selectExpr(
        "*", f"try_divide({numerator}, v_east * v_east + v_north * v_north) AS tcpa_sec"
    )


def _distance_after_sql(seconds: str) -> str:
    return (
        f"sqrt(pow(east + v_east * {seconds}, 2) + pow(north + v_north * {seconds}, 2))"
    )


def get_latest_fix_per_minute(fixes: DataFrame, sequencer: Sequencer) -> DataFrame:
    """Return each vessel's latest fix per UTC minute, with the minute's start as ``minute_ts``."""
    with_next = sequencer.with_neighbours(fixes, following=("ts",))
    with_minute = with_next.withColumn(
        "minute_ts", clock.period_start("ts", clock.MINUTE)
    )
    has_next_in_minute = clock.period_start("next_ts", clock.MINUTE).eqNullSafe(
        col("minute_ts")
    )
    return with_minute.filter(~has_next_in_minute).drop("next_ts")


def find_nearest_vessels(
    moving_fixes: DataFrame, sequencer: Sequencer, radius_m: float = SEARCH_RADIUS_M
) -> DataFrame:
    """For each vessel and minute, count the neighbours within ``radius_m`` and find the nearest."""
    latest_fixes = get_latest_fix_per_minute(moving_fixes, sequencer).selectExpr(
        "mmsi", "minute_ts AS ts", "lat", "lon"
    )
    latest_fixes, salt = salt_dense_cells(latest_fixes, sequencer)
    neighbours = (
        find_close_pairs(
            latest_fixes, Reach(radius_m, 0), salt=salt, tasks=sequencer.tasks
        )
        .withColumn("mm", to_millimetres("dist_m"))
        .selectExpr("*", "stack(2, mmsi_a, mmsi_b, mmsi_b, mmsi_a) AS (mmsi, other)")
        .selectExpr("mmsi", "ts_a AS ts", "struct(mm, other, dist_m) AS seen")
    )
    return (
        neighbours.unionByName(
            latest_fixes.select("mmsi", "ts"), allowMissingColumns=True
        )
        .groupBy("mmsi", expr("ts AS minute_ts"))
        .agg(
            expr("count(seen) AS n_neighbours"),
            expr("min(seen).other AS nearest_mmsi"),
            expr("min(seen).dist_m AS dist_m"),
        )
    )
