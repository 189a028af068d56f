"""Tests for vessel history, contacts, scoring and ranking on handcrafted encounters."""

from itertools import chain

from keelgap.operators import naming, scoring
from keelgap.operators.contacts import PAIR_KEYS
from keelgap.plans.detection import Detection
from keelgap.queries import maps
from keelgap.settings import Reach, ScorePoints, Settings
from tests.building import timestamp_at, make_fix, make_dataframe, assign_fix_ids, place
from tests.comparing import assert_rows_equal


def search(spark, *fixes, settings=Settings()) -> Detection:
    return Detection.over(make_dataframe(spark, assign_fix_ids(*fixes)), settings)


def test_history_computes_deltas_from_previous_moving_fix(spark):
    history = search(
        spark,
        make_fix(1, 0, sog=10.3, cog=350.0),
        make_fix(1, 5, sog=0.2, cog=100.0),
        make_fix(1, 10, sog=8.2, cog=10.0),
        make_fix(1, 10, sog=8.2, cog=None),
        make_fix(1, 500_000, sog=9.0, cog=360.0),
        make_fix(1, 500_010, sog=0.0),
        make_fix(2, 0),
    ).history
    assert_rows_equal(
        history.select(
            "fix_id", "delta_sog", "delta_cog", "report_interval_sec", "is_last_signal"
        ),
        [
            (1, None, 0.0, None, 0),
            (3, -2.1, 20.0, 10, 0),
            (4, 0.0, 0.0, 0, 0),
            (5, 0.8, 0.0, 499_990, 1),
            (7, None, 0.0, None, 1),
        ],
    )


def test_contacts_are_limited_to_30_seconds_and_150_metres(spark):
    contacts = search(
        spark,
        *(make_fix(1, 0), make_fix(2, 30), make_fix(1, 0)),
        *(make_fix(3, 1000), make_fix(4, 1031)),
        *(make_fix(6, 2000), make_fix(5, 2000, north=149.99)),
        *(make_fix(7, 3000), make_fix(8, 3000, north=150.01)),
    ).moments()
    assert_rows_equal(
        contacts.selectExpr(
            *PAIR_KEYS, "fix_id_a", "fix_id_b", "dt_sec", "round(dist_m, 3)"
        ),
        [(1, 2, 1, 2, 30, 0.0), (5, 6, 7, 6, 0, 149.99)],
    )


def make_encounter(
    index: int, metres=100.0, gap=(60, 60), silent=(False, False), **overrides
) -> list[dict]:
    """Build the fixes for one encounter between vessels ``2 * index + 1`` and ``2 * index + 2``.

    ``overrides`` maps each column to the two vessels' values at the time of the encounter.
    """
    fixes = []
    for side, north_offset in enumerate((-900, 900)):
        mmsi, seconds = 2 * index + 1 + side, index * 1000
        values = {name: pair[side] for name, pair in overrides.items()}
        fixes += [
            make_fix(mmsi, seconds - gap[side], north_offset),
            make_fix(mmsi, seconds, side * metres, **values),
        ]
        fixes += [] if silent[side] else [make_fix(mmsi, seconds + 60, north_offset)]
    return fixes


def test_score_components_at_thresholds(spark):
    cases = [
        ({"metres": 19.99}, (50, 0, 0, 0, 0)),
        ({"metres": 20.01}, (30, 0, 0, 0, 0)),
        ({"metres": 49.99}, (30, 0, 0, 0, 0)),
        ({"metres": 50.01}, (10, 0, 0, 0, 0)),
        ({"cog": (15.0, 345.0)}, (10, 0, 0, 0, 0)),
        ({"cog": (0.0, 15.01)}, (10, 20, 0, 0, 0)),
        ({"cog": (30.004, None)}, (10, 20, 0, 0, 0)),
        ({"cog": (20.0, 329.99)}, (10, 40, 0, 0, 0)),
        ({"sog": (8.01, 11.99)}, (10, 0, 0, 0, 0)),
        ({"sog": (10.0, 12.0)}, (10, 0, 15, 0, 0)),
        ({"sog": (15.0, 8.0)}, (10, 0, 30, 0, 0)),
        ({"gap": (120, 121)}, (10, 0, 0, 0, 0)),
        ({"gap": (121, 60)}, (10, 0, 0, -30, 0)),
        ({"silent": (False, True)}, (10, 0, 0, 0, 100)),
        ({"silent": (True, True)}, (10, 0, 0, 0, 100)),
        (
            {
                "metres": 4.1,
                "cog": (90.0, 0.0),
                "sog": (13.0, 10.0),
                "silent": (True, False),
            },
            (50, 40, 15, 0, 100),
        ),
    ]
    fixes = chain.from_iterable(
        make_encounter(i, **case) for i, (case, _) in enumerate(cases)
    )
    assert_rows_equal(
        search(spark, *fixes)
        .events()
        .select("mmsi_a", *scoring.SCORE_COMPONENTS, "danger_score"),
        [
            (2 * i + 1, *components, sum(components))
            for i, (_, components) in enumerate(cases)
        ],
    )


def test_event_uses_closest_contact_even_if_another_scores_higher(spark):
    events = search(
        spark,
        *(make_fix(1, 0), make_fix(2, 5, north=60)),
        *(make_fix(1, 60), make_fix(2, 65, north=60)),
        *(make_fix(1, 120), make_fix(2, 120, north=100, cog=90.0)),
    ).events()
    midpoint = place(30)
    assert_rows_equal(
        events.select(
            "fix_id_a", "collision_ts", "collision_lat", "collision_lon", "danger_score"
        ),
        [(1, timestamp_at(0), midpoint["lat"], midpoint["lon"], 10)],
    )


def test_events_are_ranked_by_score_then_distance_then_mmsi(spark):
    encounters = [
        {"metres": 90.0},
        {"metres": 90.0},
        {"metres": 80.0},
        {"silent": (True, False)},
    ]
    fixes = chain.from_iterable(
        make_encounter(i, **case) for i, case in enumerate(encounters)
    )
    ranked = search(spark, *fixes).ranked()
    assert_rows_equal(
        ranked.select("event_rank", "mmsi_a"), [(1, 7), (2, 5), (3, 1), (4, 3)]
    )


def test_settings_override_contact_thresholds_score_points_and_top_n(spark):
    settings = Settings(
        contact=Reach(400.0, 5),
        points=ScorePoints(dist_far=77),
        sparse_on_both_sides=True,
        top_n=1,
    )
    fixes = make_encounter(0, 399.0, gap=(60, 121)) + make_encounter(1, 30.0)
    top_events = search(spark, *fixes, settings=settings).top_events()
    assert_rows_equal(
        top_events.select("mmsi_a", "name_a", "danger_score"), [(1, None, 77 - 30)]
    )


def test_vessel_name_is_first_non_blank_reported_name(spark):
    names = [(1, 0, None), (1, 1, "  "), (1, 3, "LATER"), (1, 2, " ærø  ii@ ")]
    names += [(2, 0, ""), (3, 0, "\t")]
    fixes = make_dataframe(
        spark,
        assign_fix_ids(*(make_fix(mmsi, t, name=name) for mmsi, t, name in names)),
    )
    assert_rows_equal(
        naming.get_first_reported_names(fixes), [(1, "ærø  ii@"), (3, "\t")]
    )


def test_event_tracks_span_ten_minutes_before_and_after_incident(spark, data):
    fixes = assign_fix_ids(
        *(make_fix(1, t) for t in (-601, -600, 600, 601)), make_fix(2, 0, name="NORA")
    )
    incidents = [
        {"incident_id": 1, "mmsi_a": 1, "mmsi_b": 1, "ts": timestamp_at(0)},
        {"incident_id": 2, "mmsi_a": None, "mmsi_b": 2, "ts": timestamp_at(60)},
        {"incident_id": 3, "mmsi_a": 1, "mmsi_b": 2, "ts": None},
    ]
    points = maps.event_tracks(spark, data(fixes=fixes, incidents=incidents))
    assert_rows_equal(
        points.select("incident_id", "offset_sec", "label"),
        [
            (1, -600, "UNKNOWN (MMSI 1)"),
            (1, 600, "UNKNOWN (MMSI 1)"),
            (2, -60, "NORA (MMSI 2)"),
        ],
    )
