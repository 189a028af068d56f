"""Tests that the pair search matches a brute-force comparison and keeps tile sizes bounded."""

import random
from itertools import combinations

import pytest

from keelgap.operators import pairing
from keelgap.settings import Reach
from tests.building import (
    timestamp_at,
    make_fix,
    make_dataframe,
    metres_between,
    assign_fix_ids,
)
from tests.comparing import assert_rows_equal, to_sorted_rows

POINT_COLUMNS = ("fix_id", "mmsi", "ts", "lat", "lon")

# Edge-case locations for spatial grids, as (lat, lon, lat spread, lon spread) in degrees.
TEST_LOCATIONS = [
    (55.225, 14.245, 0.004, 0.007),
    (51.8, 180.0, 0.004, 0.006),
    (0.0, 0.0, 0.004, 0.004),
    (86.4, -90.0, 0.004, 0.06),
    (89.998, 0.0, 0.002, 180.0),
    (-89.998, 0.0, 0.002, 180.0),
]


@pytest.fixture(scope="module")
def points() -> list[dict]:
    rng = random.Random(5)
    return assign_fix_ids(
        *(
            {
                "mmsi": rng.choice((3, 3, rng.randint(1, 9))),
                "ts": timestamp_at(rng.choice((0, rng.randint(-200, 200)))),
                "lat": lat + rng.uniform(-lat_spread, lat_spread),
                "lon": (lon + rng.uniform(-lon_spread, lon_spread) + 180) % 360 - 180,
                "sog": rng.choice((0.0, 5.0, 5.0)),
            }
            for lat, lon, lat_spread, lon_spread in TEST_LOCATIONS
            for _ in range(150)
        )
    )


def reference_close_pairs(points: list[dict], reach: Reach) -> list[tuple[dict, dict]]:
    return [
        (a, b)
        for a, b in combinations(sorted(points, key=lambda point: point["mmsi"]), 2)
        if a["mmsi"] < b["mmsi"]
        and abs((a["ts"] - b["ts"]).total_seconds()) <= reach.seconds
        and metres_between(a, b) <= reach.metres
    ]


@pytest.mark.parametrize(
    "reach", [Reach(150, 30), Reach(40, 180), Reach(1852, 0)], ids=str
)
@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_each_close_pair_is_found_once(request, session, points, reach):
    points_df = make_dataframe(request.getfixturevalue(session), points)
    pairs_df = pairing.find_close_pairs(points_df.select(*POINT_COLUMNS), reach)
    expected = [
        (a["fix_id"], b["fix_id"]) for a, b in reference_close_pairs(points, reach)
    ]
    assert len(expected) > 100
    assert_rows_equal(pairs_df.select("fix_id_a", "fix_id_b"), expected)


@pytest.mark.parametrize("salt", [None, "third"])
@pytest.mark.parametrize("alike", [True, False], ids=["same", "opposite"])
def test_pairs_can_be_filtered_by_same_or_opposite_values(cramped, points, alike, salt):
    points_df = make_dataframe(cramped, points).selectExpr(
        *POINT_COLUMNS, "sog = 0 AS still", "fix_id % 3 AS third"
    )
    filter_kwargs = {"same": ["still"]} if alike else {"opposite": "still"}
    pairs_df = pairing.find_close_pairs(
        points_df, Reach(150, 30), salt=salt, **filter_kwargs
    )
    expected = [
        (a["fix_id"], b["fix_id"])
        for a, b in reference_close_pairs(points, Reach(150, 30))
        if (a["sog"] == b["sog"]) == alike
    ]
    assert_rows_equal(pairs_df.select("fix_id_a", "fix_id_b"), expected)


def tile_sizes(session, fixes: list[dict]) -> list[int]:
    single_cell_df = make_dataframe(session, assign_fix_ids(*fixes)).selectExpr(
        "fix_id", "mmsi", "0L AS _cell"
    )
    return [
        size
        for _, size in pairing.explode_to_tiles(single_cell_df)
        .groupBy("_tile")
        .count()
        .collect()
    ]


def test_single_vessel_cell_produces_no_tiles(cramped):
    assert tile_sizes(cramped, [make_fix(5, 0)] * 2000) == []


def test_comparisons_scale_linearly_for_high_volume_vessel(cramped):
    sizes = tile_sizes(
        cramped, [make_fix(5, 0)] * 4000 + [make_fix(1, 0), make_fix(9, 0)]
    )
    assert sum(size**2 for size in sizes) < 4000**2 / 20


def test_dense_cell_is_split_into_small_tiles(cramped):
    assert max(tile_sizes(cramped, [make_fix(mmsi, 0) for mmsi in range(1, 501)])) <= 32


def test_tiling_is_independent_of_row_order_for_safe_task_retries(cramped, points):
    def build_tiles(rows: list[dict], n_partitions: int):
        points_df = (
            make_dataframe(cramped, rows)
            .select(*POINT_COLUMNS)
            .repartition(n_partitions)
        )
        return pairing.explode_to_tiles(pairing.place(points_df, Reach(150, 30)))

    assert to_sorted_rows(build_tiles(points, 1)) == to_sorted_rows(
        build_tiles(points[::-1], 7)
    )
