"""Match fixes to watch areas: circular geofences worldwide with optional start and end dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, when

from keelgap.functions import clock, geo, rules, sql
from keelgap.operators import cleaning, grid, spans
from keelgap.operators.lookups import can_broadcast
from keelgap.operators.sequencing import Sequencer
from keelgap.settings import DEFAULTS, Settings

MAX_VISIT_GAP_SECONDS = 30 * clock.MINUTE

_AREA_COLUMNS = ("center_lat", "center_lon", "radius_m", "start_date", "end_date")
_CELLS_PER_RADIUS = 4
_MAX_CELLS_PER_AREA = (2 * _CELLS_PER_RADIUS + 2) ** 3
_MIN_CELL_M = 1000.0


def join_watch_areas(valid_fixes: DataFrame, areas: DataFrame) -> DataFrame:
    """Return one row per fix and active area containing it, with the ``area_id``."""
    return _join_candidate_areas(valid_fixes, areas).drop(*_AREA_COLUMNS)


def _join_candidate_areas(valid_fixes: DataFrame, areas: DataFrame) -> DataFrame:
    """Join fixes to areas on grid cell, so each fix is tested only against nearby areas."""
    circles = areas.withColumn(
        "radius_m", expr(f"radius_nm * {sql(geo.METRES_PER_NM)}")
    )
    n_areas, max_radius_m = circles.selectExpr(
        "count(*)", "coalesce(max(radius_m), 0)"
    ).first()
    extents = grid.cube_extents(
        "radius_m", max(max_radius_m / _CELLS_PER_RADIUS, _MIN_CELL_M)
    )
    cartesian_circles = circles.withColumns(
        geo.to_cartesian("center_lat", "center_lon")
    )
    area_cells = grid.explode_to_cells(cartesian_circles, extents).select(
        grid.CELL, "area_id", *_AREA_COLUMNS
    )
    if can_broadcast(area_cells, n_areas * _MAX_CELLS_PER_AREA):
        area_cells = broadcast(area_cells)

    position = geo.to_cartesian()
    cell_id = grid.point_cell_id(list(position), extents)
    indexed_fixes = (
        valid_fixes.withColumns(position).withColumn(grid.CELL, cell_id).drop(*position)
    )
    return (
        indexed_fixes.join(area_cells, grid.CELL)
        .filter(_is_inside_area())
        .drop(grid.CELL)
    )


def _is_inside_area(prefix: str = "") -> Column:
    day = clock.utc_day(f"{prefix}ts")
    is_active = day.between(coalesce("start_date", day), coalesce("end_date", day))
    distance = geo.distance_m(
        f"{prefix}lat", f"{prefix}lon", "center_lat", "center_lon"
    )
    return is_active & (distance <= col("radius_m"))


def aggregate_daily_traffic(
    valid_fixes: DataFrame, areas: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count fixes, vessels and moving vessels per area and UTC day, with mean speed under way."""
    per_vessel = (
        join_watch_areas(valid_fixes, areas)
        .withColumn("sog", when(rules.is_under_way(settings), col("sog")))
        .groupBy("area_id", clock.utc_day().alias("day"), "mmsi")
        .agg(
            expr("count(*) AS n"),
            expr("count(sog) AS n_sog"),
            expr("sum(sog) AS sum_sog"),
        )
    )
    return per_vessel.groupBy("area_id", "day").agg(
        expr("sum(n) AS n_fixes"),
        expr("count(*) AS n_vessels"),
        expr("count_if(n_sog > 0) AS n_moving"),
        expr("try_divide(sum(sum_sog), sum(n_sog)) AS mean_sog"),
    )


def find_area_visits(
    valid_fixes: DataFrame,
    areas: DataFrame,
    sequencer: Sequencer,
    max_gap_seconds: int = MAX_VISIT_GAP_SECONDS,
) -> DataFrame:
    """Sessionise each vessel's fixes into area visits; a fix outside or a long gap ends a visit."""
    deduplicated = cleaning.deduplicate_per_second(valid_fixes, sequencer)
    with_previous = sequencer.with_neighbours(
        deduplicated, previous=("ts", "lat", "lon")
    )
    continues_visit = (
        clock.seconds_between("prev_ts", "ts") <= max_gap_seconds
    ) & _is_inside_area("prev_")
    return spans.aggregate_runs(
        _join_candidate_areas(with_previous, areas),
        sequencer.within("area_id"),
        continues_visit,
    ).selectExpr(
        "area_id", "mmsi", "start_ts AS entered", "end_ts AS left_at", "n_fixes"
    )


def find_harbour_passages(
    valid_fixes: DataFrame,
    areas: DataFrame,
    sequencer: Sequencer,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find passages between consecutive stops in different harbours, timed in ``seconds``."""
    unbounded_dates = dict.fromkeys(("start_date", "end_date"), expr("date(NULL)"))
    harbours = areas.filter("kind = 'harbour'").withColumns(unbounded_dates)
    harbour_fixes = (
        join_watch_areas(valid_fixes.filter(rules.is_stationary(settings)), harbours)
        .groupBy("mmsi", "ts", "fix_id")
        .agg(expr("min(area_id) AS area_id"))
    )
    return (
        sequencer.with_neighbours(harbour_fixes, previous=("ts", "area_id"))
        .filter("prev_area_id != area_id")
        .withColumn("seconds", clock.seconds_between("prev_ts", "ts"))
        .selectExpr(
            "mmsi", "prev_area_id AS from_area_id", "area_id AS to_area_id", "seconds"
        )
    )


def aggregate_route_flows(passages: DataFrame) -> DataFrame:
    """Return the passage count, vessel count and exact median duration for each route.

    ``median`` keeps one counter per distinct value, and durations are whole seconds, so its
    state is bounded by the length of the period and not by the number of passages.
    """
    return passages.groupBy("from_area_id", "to_area_id").agg(
        expr("count(*) AS n_passages"),
        expr("count(DISTINCT mmsi) AS n_vessels"),
        expr("median(seconds) AS median_sec"),
    )
