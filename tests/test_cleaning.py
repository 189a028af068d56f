"""Boundary tests for the cleaning rules."""

from datetime import UTC, datetime

import pytest

from keelgap.functions import rules
from keelgap.operators import cleaning
from keelgap.plans.detection import Detection
from tests.building import make_fix, make_dataframe, assign_fix_ids
from tests.comparing import assert_rows_equal


def ids(fixes) -> list[int]:
    return sorted(fixes.select("fix_id").toArrow()["fix_id"].to_pylist())


def test_rejection_reason_and_validity_for_each_rule(spark):
    cases = [
        ({}, None),
        ({"mobile_type": None}, None),
        ({"mobile_type": "Class B", "sog": None, "cog": None}, None),
        ({"lat": 90.0, "lon": -180.0}, None),
        ({"lat": -90.0, "lon": 180.0}, None),
        ({"lat": 0.0, "lon": 1.0}, None),
        ({"ts": None, "lat": None}, "bad_time"),
        ({"mmsi": None}, "bad_mmsi"),
        ({"mmsi": 0}, "bad_mmsi"),
        ({"mmsi": -7}, "bad_mmsi"),
        ({"lon": None}, "no_position"),
        ({"lat": 91.0}, "out_of_range"),
        ({"lon": 181.0}, "out_of_range"),
        ({"lat": 0.0, "lon": -0.0}, "null_island"),
        ({"mobile_type": "class a"}, "not_a_ship"),
        ({"mobile_type": "Base Station"}, "not_a_ship"),
    ]
    fixes = make_dataframe(
        spark, assign_fix_ids(*(make_fix(1, 0) | overrides for overrides, _ in cases))
    )
    assert_rows_equal(
        fixes.select("fix_id", rules.rejection_reason(), rules.is_valid()),
        [
            (fix_id, reason, reason is None)
            for fix_id, (_, reason) in enumerate(cases, 1)
        ],
    )


def test_date_range_includes_first_and_last_second(spark):
    times = [
        (2021, 11, 30, 23, 59, 59),
        (2021, 12, 1),
        (2021, 12, 31, 23, 59, 59),
        (2022, 1, 1),
    ]
    fixes = assign_fix_ids(
        *(make_fix(1, 0, ts=datetime(*time, tzinfo=UTC)) for time in times)
    )
    assert ids(cleaning.filter_in_scope(make_dataframe(spark, fixes))) == [2, 3]


def test_fix_must_be_within_both_radius_and_bounding_box(spark):
    centre = make_fix(1, 0)
    near_edge = make_fix(1, 0, north=92_400)
    only_in_circle = make_fix(1, 0, north=92_550)
    only_in_box = make_fix(1, 0, north=80_000, east=80_000)
    fixes = assign_fix_ids(centre, near_edge, only_in_circle, only_in_box)
    in_scope_df = cleaning.filter_in_scope(make_dataframe(spark, fixes))
    assert_rows_equal(
        in_scope_df.select("fix_id", "dist_center_km"), [(1, 0.0), (2, 92.4)]
    )


@pytest.mark.parametrize(
    ("track", "kept"),
    [
        pytest.param(
            [(0, 0), (10, 9000), (20, 0), (30, 0)], [1, 4], id="the return goes too"
        ),
        pytest.param(
            [(0, 0), (10, 9000), (20, 9000)], [1, 3], id="a second bad fix stays"
        ),
        pytest.param([(0, 0), (0, 9000)], [1, 2], id="no jump within a second"),
        pytest.param(
            [(0, 0), (60, 1851), (120, 3704)], [1, 2], id="just under and over 60 knots"
        ),
        pytest.param(
            [(20, 9000), (0, 0), (10, 0)], [2, 3], id="time decides, not the id"
        ),
    ],
)
def test_removes_position_jumps(spark, track, kept):
    fixes = assign_fix_ids(*(make_fix(1, seconds, north) for seconds, north in track))
    assert ids(Detection.over(make_dataframe(spark, fixes)).cleaned) == kept


def test_jump_detection_ignores_fixes_outside_search_area(spark):
    fixes = assign_fix_ids(
        make_fix(1, 0),
        make_fix(1, 10, north=200_000),
        make_fix(1, 20),
        make_fix(2, 21, north=9000),
    )
    assert ids(Detection.over(make_dataframe(spark, fixes)).cleaned) == [1, 3, 4]


def test_moving_keeps_speeds_from_1_to_45_knots(spark):
    fixes = assign_fix_ids(
        *(make_fix(1, 0, sog=sog) for sog in (None, 0.99, 1.0, 45.0, 45.1))
    )
    assert ids(cleaning.moving(make_dataframe(spark, fixes))) == [3, 4]


def test_moving_excludes_service_craft_by_name_substring(spark):
    names = (
        None,
        " ",
        "ALBA",
        "pilot 7",
        "Caesar",
        "KBV 001",
        "Svitzer Ran",
        "sea rescue",
    )
    fixes = assign_fix_ids(*(make_fix(1, 0, name=name) for name in names))
    assert ids(cleaning.moving(make_dataframe(spark, fixes))) == [1, 2, 3]


def test_materialising_cleaned_fixes_logs_row_count(spark, caplog):
    detection = Detection.over(
        make_dataframe(
            spark, assign_fix_ids(make_fix(1, 0), make_fix(2, 0), make_fix(0, 0))
        )
    )
    with caplog.at_level("INFO", "keelgap"):
        materialised = Detection.keeping(detection.cleaned)
    assert "2 fixes are left after cleaning" in caplog.text
    assert materialised.events().count() == 1
