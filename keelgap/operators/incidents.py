"""Correlation of reported incidents with recorded AIS data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, explode, expr, lit, unix_seconds

from keelgap.functions import clock, geo, rules, sql
from keelgap.operators import grid
from keelgap.operators.contacts import PAIR_KEYS
from keelgap.operators.event_tracks import event_vessels, fixes_around
from keelgap.operators.lookups import Lookup
from keelgap.settings import DEFAULTS, Reach, Settings

WITNESS_REACH = Reach(metres=3 * geo.METRES_PER_NM, seconds=10 * clock.MINUTE)
RESPONSE_REACH = Reach(metres=1000.0, seconds=2 * clock.HOUR)
RECALL_SCORE_THRESHOLDS = (-20, 50, 100, 150, 200)
RECALL_SECONDS = 10 * clock.MINUTE


def explode_incident_vessels(incidents: DataFrame) -> DataFrame:
    """Return one row per timestamped incident and vessel involved."""
    return event_vessels(incidents, ["incident_id"], "ts")


def build_telemetry(
    incidents: DataFrame,
    valid_fixes: DataFrame,
    minutes: int = 10,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each vessel's speed and course per minute around its incident, including empty minutes."""
    vessels = explode_incident_vessels(incidents)
    group_keys = ["incident_id", "mmsi", "minute_no"]
    incident_fixes = (
        fixes_around(
            vessels, valid_fixes, -minutes * clock.MINUTE, minutes * clock.MINUTE - 1
        )
        .withColumn("minute_no", expr(f"int(floor(offset_sec / {clock.MINUTE}))"))
        .withColumns(rules.clean_motion_columns(settings))
        .select(*group_keys, "ts", "fix_id", "sog", "cog")
    )
    minute_spine = vessels.selectExpr(
        "incident_id",
        "mmsi",
        f"explode(sequence({-minutes}, {minutes - 1})) AS minute_no",
    )
    return (
        incident_fixes.unionByName(minute_spine, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            expr("count(fix_id) AS n_fixes"),
            expr("min(sog) AS min_sog"),
            expr("avg(sog) AS mean_sog"),
            expr(
                "max_by(cog, struct(ts, fix_id)) FILTER (WHERE cog IS NOT NULL) AS last_cog"
            ),
        )
    )


def find_nearby_fixes(
    incidents: DataFrame,
    valid_fixes: DataFrame,
    radius_m: float,
    start_sec: int,
    end_sec: int,
) -> DataFrame:
    """Find uninvolved vessels' fixes within ``radius_m`` of each incident.

    The time window runs from ``start_sec`` to ``end_sec`` inclusive, relative to the incident.
    Only incidents are replicated to neighbouring cells; each fix maps to a single cell.
    """
    extents = [
        *grid.cube_extents(radius_m, 2 * radius_m),
        grid.Extent(
            f"event_t + {start_sec}", f"event_t + {end_sec}", end_sec - start_sec + 1
        ),
    ]
    coordinates = geo.to_cartesian()
    valid_incidents = incidents.filter(
        f"ts IS NOT NULL AND {rules.VALID_COORDINATES}"
    ).withColumns(coordinates | {"event_t": unix_seconds("ts")})
    incident_cells = grid.explode_to_cells(valid_incidents, extents).selectExpr(
        grid.CELL,
        "incident_id",
        *PAIR_KEYS,
        "event_t",
        "lat AS event_lat",
        "lon AS event_lon",
    )
    fix_cell_id = grid.point_cell_id([*coordinates, "unix_seconds(ts)"], extents)
    return (
        Lookup(incident_cells, grid.CELL)
        .join_to(
            valid_fixes.withColumns(coordinates).withColumn(grid.CELL, fix_cell_id)
        )
        .withColumns(
            {
                "offset_sec": expr("unix_seconds(ts) - event_t"),
                "dist_m": geo.distance_m("lat", "lon", "event_lat", "event_lon"),
            }
        )
        .filter(
            f"offset_sec >= {start_sec} AND offset_sec <= {end_sec} "
            f"AND NOT (mmsi <=> mmsi_a OR mmsi <=> mmsi_b) AND dist_m <= {sql(radius_m)}"
        )
        .select("incident_id", "mmsi", "ts", "fix_id", "offset_sec", "dist_m")
    )


def find_witnesses(
    incidents: DataFrame, valid_fixes: DataFrame, reach: Reach = WITNESS_REACH
) -> DataFrame:
    """Find uninvolved vessels that were near each incident when it happened."""
    nearby_fixes = find_nearby_fixes(
        incidents, valid_fixes, reach.metres, -reach.seconds, reach.seconds
    )
    return nearby_fixes.groupBy("incident_id", "mmsi").agg(
        expr("count(*) AS n_fixes"),
        expr("min(ts) AS first_ts"),
        expr("max(ts) AS last_ts"),
        expr("min(dist_m) AS min_dist_m"),
    )


def summarise_response(
    incidents: DataFrame,
    valid_fixes: DataFrame,
    reach: Reach = RESPONSE_REACH,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each incident's first service craft on scene, response time and responder count."""
    service_fixes = valid_fixes.filter(rules.is_service_craft(settings))
    arrivals = (
        find_nearby_fixes(incidents, service_fixes, reach.metres, 0, reach.seconds)
        .groupBy("incident_id")
        .agg(
            expr("min(struct(offset_sec, fix_id, mmsi)) AS first"),
            expr("count(DISTINCT mmsi) AS n_responders"),
        )
    )
    return incidents.join(arrivals, "incident_id", "left").selectExpr(
        "incident_id",
        "first.mmsi AS responder_mmsi",
        "first.offset_sec AS response_sec",
        "coalesce(n_responders, 0) AS n_responders",
    )


def compute_recall(
    incidents: DataFrame,
    events: DataFrame,
    min_scores: Sequence[int] = RECALL_SCORE_THRESHOLDS,
) -> DataFrame:
    """Compute detection recall on reviewed incidents, by verdict and score threshold."""
    # If one MMSI is null, least and greatest both return the other, so no event matches.
    reviewed_incidents = incidents.filter("verdict IS NOT NULL").selectExpr(
        "verdict",
        "ts",
        "least(mmsi_a, mmsi_b) AS mmsi_a",
        "greatest(mmsi_a, mmsi_b) AS mmsi_b",
    )
    in_time_window = (
        F.abs(clock.seconds_between("ts", "collision_ts")) <= RECALL_SECONDS
    )
    return (
        reviewed_incidents.join(events, list(PAIR_KEYS), "left")
        .withColumn("min_score", explode(lit(list(min_scores))))
        .groupBy("verdict", "min_score")
        .agg(
            expr("count(*) AS n_incidents"),
            count_if(in_time_window & expr("danger_score >= min_score")).alias(
                "n_found"
            ),
        )
        .selectExpr("*", "n_found / n_incidents AS recall")
    )
