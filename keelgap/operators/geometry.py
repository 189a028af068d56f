"""Encounter geometry: the angle between courses and the clearance between hulls."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from keelgap.functions import geo, rules
from keelgap.functions.numbers import round_half_up
from keelgap.operators.lookups import Lookup

HEAD_ON_DEG = 165
SAME_DIRECTION_DEG = 15


def with_situation(events: DataFrame) -> DataFrame:
    """Add ``angle_deg``, ``situation`` and ``relative_knots`` to events with sog and cog columns."""
    has_courses = rules.has_course("cog_a") & rules.has_course("cog_b")
    relative_speed = "hypot(v_east_a - v_east_b, v_north_a - v_north_b)"
    helper_columns = (
        geo.velocity("sog_a", "cog_a", "_a")
        | geo.velocity("sog_b", "cog_b", "_b")
        | {"_angle": geo.angle_between("cog_a", "cog_b")}
    )
    situation_expr = (
        f"CASE WHEN angle_deg >= {HEAD_ON_DEG} THEN 'head_on' "
        f"WHEN angle_deg > {SAME_DIRECTION_DEG} THEN 'crossing' "
        "WHEN angle_deg IS NOT NULL THEN 'same_way' ELSE 'unknown' END AS situation"
    )
    return (
        events.withColumns(helper_columns)
        .withColumns(
            {
                "angle_deg": when(has_courses, round_half_up("_angle", 2)),
                "relative_knots": when(has_courses, round_half_up(relative_speed, 3)),
            }
        )
        .selectExpr("*", situation_expr)
        .drop(*helper_columns)
    )


def with_clearance(events: DataFrame, vessel_register: DataFrame) -> DataFrame:
    """Add ``clearance_m``, the distance between two rectangular hulls, to events with cog columns.

    The clearance is 0 if the hulls touch or overlap, and null if a dimension or course is unknown.
    """
    hulls = vessel_register.dropna(
        subset=["size_a", "size_b", "size_c", "size_d"]
    ).selectExpr(
        "mmsi",
        """named_struct(
            'half_length', (size_a + size_b) / 2, 'half_width', (size_c + size_d) / 2,
            'ahead', (size_a - size_b) / 2, 'starboard', (size_c - size_d) / 2)""",
    )
    hull_pairs = Lookup(hulls.toDF("mmsi", "hull"), "mmsi").join_to_pairs(
        events, "left"
    )
    for side in "ab":
        hull_pairs = hull_pairs.withColumns(_hull_pose(side))
    # Offset from the centre of hull a to the centre of hull b.
    east = geo.metres_east("lon_a", "lon_b", "collision_lat") + expr(
        "mid_east_b - mid_east_a"
    )
    north = geo.metres_north("lat_a", "lat_b") + expr("mid_north_b - mid_north_a")
    hull_pairs = hull_pairs.withColumns({"east": east, "north": north})
    for own, other in ("ab", "ba"):
        hull_pairs = hull_pairs.withColumns(_relative_pose(own, other)).withColumns(
            _hull_separation(own, other)
        )

    has_geometry = rules.has_course("cog_a") & rules.has_course("cog_b")
    has_geometry &= expr("hull_a IS NOT NULL AND hull_b IS NOT NULL")
    clearance = round_half_up("if(apart_a OR apart_b, least(corner_a, corner_b), 0)", 3)
    return hull_pairs.select(
        *events.columns, when(has_geometry, clearance).alias("clearance_m")
    )


def _hull_pose(side: str) -> dict[str, Column]:
    """Return a hull's orientation and the east and north offsets from its antenna to its centre."""
    sin = f"sin(radians(cog_{side}))"
    cos = f"cos(radians(cog_{side}))"
    hull = f"hull_{side}"
    return {
        f"sin_{side}": expr(sin),
        f"cos_{side}": expr(cos),
        f"mid_east_{side}": expr(f"{hull}.ahead * {sin} + {hull}.starboard * {cos}"),
        f"mid_north_{side}": expr(f"{hull}.ahead * {cos} - {hull}.starboard * {sin}"),
    }


def _relative_pose(own: str, other: str) -> dict[str, Column]:
    """Return the centre and orientation of hull ``other`` in the reference frame of hull ``own``.

    Rectangles are symmetric about their centres, so the sign of the offset does not matter.
    """
    return {
        "along": expr(f"east * sin_{own} + north * cos_{own}"),
        "across": expr(f"east * cos_{own} - north * sin_{own}"),
        "turn_sin": expr(f"sin(radians(cog_{other} - cog_{own}))"),
        "turn_cos": expr(f"cos(radians(cog_{other} - cog_{own}))"),
    }


def _hull_separation(own: str, other: str) -> dict[str, Column]:
    """Return the separating axis test for ``own`` and its distance to the nearest ``other`` corner.

    Two rectangles are disjoint if and only if an edge of one separates them. In that case, the
    minimum distance between them occurs at a corner of one rectangle.
    """
    other_half_length = f"hull_{other}.half_length"
    other_half_width = f"hull_{other}.half_width"
    own_half_length = f"hull_{own}.half_length"
    own_half_width = f"hull_{own}.half_width"
    is_separated = (
        f"abs(along) > {own_half_length} + {other_half_length} * abs(turn_cos) + {other_half_width} * abs(turn_sin) OR "
        f"abs(across) > {own_half_width} + {other_half_length} * abs(turn_sin) + {other_half_width} * abs(turn_cos)"
    )
    corner_distances = []
    for length_sign, width_sign in product((1, -1), repeat=2):
        along = f"along + {length_sign} * {other_half_length} * turn_cos - {width_sign} * {other_half_width} * turn_sin"
        across = f"across + {length_sign} * {other_half_length} * turn_sin + {width_sign} * {other_half_width} * turn_cos"
        corner_distances.append(
            f"hypot(greatest(abs({along}) - {own_half_length}, 0), "
            f"greatest(abs({across}) - {own_half_width}, 0))"
        )
    return {
        f"apart_{own}": expr(is_separated),
        f"corner_{own}": expr(f"least({', '.join(corner_distances)})"),
    }
