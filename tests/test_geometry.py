"""Tests for closest approach, and for hull clearance against a brute-force polygon distance."""

import cmath
import math
import random

import pytest

from keelgap.queries import approaches, encounters
from tests.building import timestamp_at, make_fix, assign_fix_ids
from tests.comparing import to_sorted_rows

SIZE_COLUMNS = ("size_a", "size_b", "size_c", "size_d")


def compute_hull_corners(antenna: complex, cog: float, sizes: dict) -> list[complex]:
    """Return the hull corners as ``north + east * 1j``.

    In this representation the course is a rotation angle and starboard is positive.
    """
    bow, stern, starboard, port = (sizes[name] for name in SIZE_COLUMNS)
    corners = [(bow, starboard), (-stern, starboard), (-stern, -port), (bow, -port)]
    return [
        antenna + complex(*corner) * cmath.rect(1, math.radians(cog))
        for corner in corners
    ]


def polygon_distance(first: list[complex], second: list[complex]) -> float:
    def get_edges(corners):
        return list(zip(corners, corners[1:] + corners[:1]))

    def is_left(point, start, end):
        return ((point - start) / (end - start)).imag > 0

    def distance_to_edge(point, start, end):
        fraction = min(max(((point - start) / (end - start)).real, 0), 1)
        return abs(point - start - fraction * (end - start))

    pairs = [(first, second), (second, first)]
    contains = any(
        all(is_left(other[0], *edge) for edge in get_edges(polygon))
        for polygon, other in pairs
    )
    intersects = any(
        is_left(a, c, d) != is_left(b, c, d) and is_left(c, a, b) != is_left(d, a, b)
        for a, b in get_edges(first)
        for c, d in get_edges(second)
    )
    if contains or intersects:
        return 0.0
    return min(
        distance_to_edge(p, *edge)
        for polygon, other in pairs
        for p in other
        for edge in get_edges(polygon)
    )


def test_hull_clearance_matches_polygon_distance_for_random_hulls(spark, data):
    rng = random.Random(8)
    fixes = []
    reports = []
    expected = {}
    for i in range(400):
        hulls = []
        for mmsi in (2 * i + 1, 2 * i + 2):
            antenna = complex(rng.uniform(-45, 45), rng.uniform(-45, 45))
            cog = rng.choice((0.0, 90.0, rng.uniform(0, 359), rng.uniform(0, 359)))
            sizes = {
                name: rng.uniform(0.5, rng.choice((3, 20, 90))) for name in SIZE_COLUMNS
            }
            fixes.append(make_fix(mmsi, i * 100, antenna.real, antenna.imag, cog=cog))
            reports.append(
                {"report_id": mmsi, "mmsi": mmsi, "ts": timestamp_at(0)} | sizes
            )
            hulls.append(compute_hull_corners(antenna, cog, sizes))
        expected[2 * i + 1] = polygon_distance(*hulls)
    fixes[0]["cog"], fixes[3]["cog"] = 360.0, None
    reports[4]["size_d"], reports[7]["ts"] = 0.0, None
    expected |= dict.fromkeys((1, 3, 5, 7))

    actual = encounters.hull_clearance(
        spark, data(fixes=assign_fix_ids(*fixes), static_reports=reports)
    )
    assert 20 < list(expected.values()).count(0.0) < 380
    clearances = dict(to_sorted_rows(actual.select("mmsi_a", "clearance_m")))
    assert clearances == pytest.approx(expected, abs=0.002)


def test_interpolated_distance_is_zero_when_vessels_cross_between_reports(spark, data):
    crossing = [
        make_fix(1, 0, -500),
        make_fix(1, 60, 500),
        make_fix(2, 15, east=-250),
        make_fix(2, 75, east=750),
    ]
    too_sparse = [row | {"mmsi": row["mmsi"] + 2} for row in crossing[:2]]
    too_sparse[1]["ts"] = timestamp_at(61)
    actual = approaches.interpolated_approach(
        spark, data(fixes=assign_fix_ids(*crossing, *too_sparse))
    )
    assert to_sorted_rows(actual) == [(1, 2, 0.0)]


def test_interpolated_approach_is_detected_along_long_outlier_segment(spark, data):
    outlier_track = [
        make_fix(1, 0, -30_000),
        make_fix(1, 10, 30_000),
        make_fix(1, 20, 30_000),
    ]
    nearby_track = [make_fix(2, 0, east=100), make_fix(2, 20, east=100)]
    actual = approaches.interpolated_approach(
        spark, data(fixes=assign_fix_ids(*outlier_track, *nearby_track))
    )
    assert to_sorted_rows(actual) == [(1, 2, pytest.approx(100, abs=1))]


def test_approach_is_predicted_only_for_converging_courses(spark, data):
    ten_mps_in_knots = 10 * 3600 / 1852
    converging = [
        make_fix(1, 50, cog=0.0),
        make_fix(2, 40, north=1500, east=100, cog=180.0),
    ]
    parallel = [make_fix(3, 650), make_fix(4, 650, east=50)]
    diverging = [make_fix(5, 1250, cog=180.0), make_fix(6, 1250, north=50)]
    fixes = assign_fix_ids(
        *(row | {"sog": ten_mps_in_knots} for row in converging + parallel + diverging)
    )
    [actual] = to_sorted_rows(approaches.predicted_approach(spark, data(fixes=fixes)))
    assert actual[:3] == (timestamp_at(0), 1, 2)
    assert actual[3:] == pytest.approx((math.hypot(1200, 100), 60, 100), abs=0.05)
