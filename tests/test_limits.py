"""Hand-computed boundary cases on both sides of every threshold in the summary queries."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import accumulate
from typing import NamedTuple

import pytest

from keelgap.queries.catalogue import QUERIES
from tests.building import timestamp_at, make_fix, assign_fix_ids, place, write_tables
from tests.comparing import assert_rows_equal

DAY = 86_400
MIDNIGHT = DAY // 2
NEW_YEAR = MIDNIGHT + 18 * DAY
TODAY = date(2021, 12, 13)
TOMORROW = date(2021, 12, 14)


class QueryCase(NamedTuple):
    """A query's input ``tables``, the output ``columns`` to check and the ``expected`` rows."""

    tables: dict[str, list[dict]]
    columns: str
    expected: list[tuple]


def over(*fixes: dict, **tables: list[dict]) -> dict[str, list[dict]]:
    return {"fixes": assign_fix_ids(*fixes), **tables}


def make_vessel_pair(
    mmsi: int, distance_m: float, seconds: int = 0, **second_overrides: object
) -> list[dict]:
    """Build fixes for ``mmsi`` and ``mmsi + 1``, ``distance_m`` apart and far from other pairs."""
    north = 300 * mmsi
    return [
        make_fix(mmsi, seconds, north),
        make_fix(mmsi + 1, seconds, north + distance_m, **second_overrides),
    ]


def make_fixes_with_gaps(mmsi: int, *gaps: int, **overrides: object) -> list[dict]:
    """Build one fix at noon and another after each gap, given in seconds."""
    return [
        make_fix(mmsi, seconds, **overrides) for seconds in accumulate(gaps, initial=0)
    ]


def area(area_id: int, north: float = 0, **overrides: object) -> dict:
    centre = {f"center_{name}": degrees for name, degrees in place(north).items()}
    return (
        {"area_id": area_id, "kind": "harbour", "radius_nm": 1.0} | centre | overrides
    )


def make_incident(incident_id: int, seconds: int = 0) -> dict:
    return {
        "incident_id": incident_id,
        "mmsi_a": 1,
        "ts": timestamp_at(seconds),
    } | place(0)


def make_destination_reports(*reports: tuple[int, str | None]) -> list[dict]:
    return [
        {
            "report_id": report_id,
            "mmsi": 1,
            "ts": timestamp_at(seconds),
            "destination": destination,
        }
        for report_id, (seconds, destination) in enumerate(reports, 1)
    ]


def make_fixes_outside_area(
    mmsi: int, sog_by_time: dict[int, float | None]
) -> list[dict]:
    """Build fixes outside the search area from a mapping of time offset to speed."""
    return [
        make_fix(mmsi, seconds, lat=10.0, sog=sog)
        for seconds, sog in sog_by_time.items()
    ]


CASES = {
    "daily_top_events": QueryCase(
        over(
            *(row for i in range(6) for row in make_vessel_pair(2 * i + 1, 15 - i)),
            make_fix(21, MIDNIGHT - 1, -900),
            make_fix(22, MIDNIGHT, -899),
            *make_vessel_pair(23, 60, MIDNIGHT),
        ),
        "day day_rank mmsi_a danger_score",
        [(TODAY, rank, mmsi, 150) for rank, mmsi in enumerate((21, 11, 9, 7, 5), 1)]
        + [(TOMORROW, 1, 23, 110)],
    ),
    "established_pairs": QueryCase(
        over(
            *make_vessel_pair(1, 5) * 9,
            make_fix(1, 0, 300),
            *make_vessel_pair(3, 10) * 10,
        ),
        "mmsi_a established_rank event_rank n_fixes_a n_fixes_b",
        [(3, 1, 2, 10, 10)],
    ),
    "encounter_episodes": QueryCase(
        over(
            *(
                row
                for seconds in (0, 600, 1201, 1800)
                for row in make_vessel_pair(1, 10, seconds)
            )
        ),
        "start_ts end_ts n_contacts is_escort",
        [
            (timestamp_at(0), timestamp_at(600), 2, True),
            (timestamp_at(1201), timestamp_at(1800), 2, False),
        ],
    ),
    "vessel_risk_profile": QueryCase(
        over(
            *make_fixes_with_gaps(1, 600, 601), make_fix(2, 0, 10), make_fix(3, 0, 5000)
        ),
        "mmsi underway_sec n_partners worst_partner partners_per_hour",
        [(1, 600, 1, 2, 6.0), (2, 0, 1, 1, None), (3, 0, 0, None, None)],
    ),
    "encounter_hotspots": QueryCase(
        over(
            make_fix(1, 0, -10), make_fix(2, 0, 9), make_fix(3, 900), make_fix(4, 900)
        ),
        "cell_lat cell_lon n_events n_vessels events_per_vessel",
        [(-1, 0, 1, 1, 1.0), (0, 0, 1, 3, 1 / 3)],
    ),
    "ship_type_encounters": QueryCase(
        over(
            *make_vessel_pair(1, 19.999, ship_type="Tug"),
            *make_vessel_pair(1, 19.999, ship_type="Cargo"),
            *make_vessel_pair(3, 20.001, ship_type="Cargo"),
        ),
        "type_1 type_2 n_pairs n_close mean_score max_score",
        [("Cargo", "Undefined", 2, 1, (50 + 130) / 2, 130)],
    ),
    "encounter_geometry": QueryCase(
        over(
            *(
                row
                for i, cog in enumerate((165.0, 164.99, 345.0, 15.01, 360.0))
                for row in make_vessel_pair(2 * i + 1, 10, cog=cog)
            )
        ),
        "mmsi_a angle_deg situation",
        [
            (1, 165.0, "head_on"),
            (3, 164.99, "crossing"),
            (5, 15.0, "same_way"),
            (7, 15.01, "crossing"),
            (9, None, "unknown"),
        ],
    ),
    "approx_co_travel": QueryCase(
        over(
            *(
                make_fix(mmsi, 600 * slot, north=5000 * (mmsi // 10))
                for mmsi, slots in {
                    10: (0, 1, 2),
                    11: (1, 2, 3),
                    20: (0, 1, 2),
                    21: (1, 2, 3, 4),
                    30: (0, 1),
                    31: (0, 1),
                }.items()
                for slot in slots
            )
        ),
        "mmsi_a mmsi_b similarity",
        [(10, 11, 0.5)],
    ),
    "traffic_density": QueryCase(
        over(
            *(
                make_fix(1, 0, sog=sog)
                for sog in (None, 0.1, 0.11, 1.0, 1.01, 5.0, 5.01, 12.0, 12.01)
            )
        ),
        "n_fixes n_vessels n_blue n_darkblue n_red n_orange n_yellow n_green",
        [(9, 1, 1, 1, 2, 2, 2, 1)],
    ),
    "bucket_neighbourhoods": QueryCase(
        over(
            *make_fixes_with_gaps(1, 59, 1, 60),
            make_fix(2, 0, -1, -1),
            make_fix(3, 0, 2300),
        ),
        "cell_lat n_fixes near_fixes near_vessels",
        [(0, 2, 4, 2), (0, 1, 5, 2), (0, 1, 2, 1), (-1, 1, 4, 2), (2, 1, 1, 1)],
    ),
    "vessel_stops": QueryCase(
        over(
            *make_fixes_with_gaps(1, 900, 900, sog=0.99),
            *make_fixes_with_gaps(2, 900, 899, sog=0.0),
            *make_fixes_with_gaps(3, 900, 901, sog=0.0),
            *make_fixes_with_gaps(4, 900, 900, sog=1.0),
        ),
        "mmsi start_ts end_ts n_fixes",
        [(1, timestamp_at(0), timestamp_at(1800), 3)],
    ),
    "daily_distance": QueryCase(
        over(
            *make_fixes_with_gaps(1, 600, 601, sog=1.0),
            *make_fixes_with_gaps(2, 10, sog=0.99),
            *(make_fix(3, 60 * i, north) for i, north in enumerate((0, 1851.9, 3704))),
            make_fix(4, MIDNIGHT - 1),
            make_fix(4, MIDNIGHT),
        ),
        "mmsi day n_steps distance_nm underway_sec",
        [
            (1, TODAY, 1, 0.0, 600),
            (3, TODAY, 1, 1851.9 / 1852, 60),
            (4, TOMORROW, 1, 0.0, 1),
        ],
    ),
    "sharp_manoeuvres": QueryCase(
        over(
            *(make_fix(mmsi, 0) for mmsi in range(1, 6)),
            make_fix(1, 60, sog=8.0),
            make_fix(2, 61, sog=8.0),
            make_fix(3, 60, sog=8.01),
            make_fix(4, 60, cog=330.0),
            make_fix(5, 60, cog=329.99),
        ),
        "mmsi speed_drop turn_deg",
        [(1, 2.0, 0.0), (5, 0.0, 30.01)],
    ),
    "area_visits": QueryCase(
        over(
            *make_fixes_with_gaps(1, 1800, 1801),
            *(make_fix(2, i, north) for i, north in enumerate((1851.9, 1852.1, 0))),
            *(
                make_fix(3, seconds)
                for seconds in (-MIDNIGHT - 1, -MIDNIGHT, MIDNIGHT - 1, MIDNIGHT)
            ),
            watch_areas=[area(1, start_date=TODAY, end_date=TODAY)],
        ),
        "mmsi entered n_fixes",
        [
            (1, timestamp_at(0), 2),
            (1, timestamp_at(3601), 1),
            (2, timestamp_at(0), 1),
            (2, timestamp_at(2), 1),
        ]
        + [(3, timestamp_at(-MIDNIGHT), 1), (3, timestamp_at(MIDNIGHT - 1), 1)],
    ),
    "harbour_flows": QueryCase(
        over(
            *(make_fix(mmsi, 0, sog=0.0) for mmsi in range(1, 5)),
            make_fix(1, 100, 9000, sog=0.99),
            make_fix(2, 301, 9000 + 1851.9, sog=0.0),
            make_fix(3, 100, 9000, sog=1.0),
            make_fix(4, 100, 9000 + 1852.1, sog=0.0),
            watch_areas=[area(1), area(2, 9000), area(3, 9000)],
        ),
        "from_area_id to_area_id n_passages n_vessels median_sec",
        [(1, 2, 2, 2, 200.5)],
    ),
    "incident_telemetry": QueryCase(
        over(
            *(make_fix(1, seconds, sog=45.0) for seconds in (-601, -600, 599, 600)),
            make_fix(1, -1, sog=45.01, cog=360.0),
            make_fix(1, 0, sog=0.0),
            incidents=[make_incident(1)],
        ),
        "minute_no n_fixes min_sog last_cog",
        [(-10, 1, 45.0, 0.0), (-1, 1, None, None), (0, 1, 0.0, 0.0), (9, 1, 45.0, 0.0)]
        + [(minute, 0, None, None) for minute in (*range(-9, -1), *range(1, 9))],
    ),
    "incident_response": QueryCase(
        over(
            *(
                make_fix(mmsi, seconds, north, name="Pilot 1")
                for mmsi, seconds, north in (
                    (1, 0, 0),
                    (2, -1, 0),
                    (3, 0, 999.9),
                    (4, 0, 1000.1),
                    (5, DAY + 7200, 0),
                    (6, DAY + 7201, 0),
                )
            ),
            incidents=[
                make_incident(1),
                make_incident(2, DAY),
                make_incident(3, 2 * DAY),
            ],
        ),
        "incident_id responder_mmsi response_sec n_responders",
        [(1, 3, 0, 1), (2, 5, 7200, 1), (3, None, None, 0)],
    ),
    "dedupe_receptions": QueryCase(
        over(
            *(
                make_fix(None, 0, name=name)
                for name in (None, "A", "a", "A ", None, "A", "A")
            )
        ),
        "fix_id name n_copies",
        [(1, None, 2), (2, "A", 3), (3, "a", 1), (4, "A ", 1)],
    ),
    "vessel_data_quality": QueryCase(
        over(
            *(make_fix(1, seconds) for seconds in (100, 40, 39, *[100] * 7)),
            *(
                make_fix(2, 60 * i, north)
                for i, north in enumerate((0, 1851.9, *[3704] * 7))
            ),
            make_fix(2, 0, lat=91.0),
        ),
        "mmsi n_rows n_valid n_repeated n_late n_jumps enough_fixes",
        [(1, 10, 10, 7, 1, 0, True), (2, 10, 9, 0, 0, 1, False)],
    ),
    "ghost_identities": QueryCase(
        over(
            *make_fixes_with_gaps(1, *[10] * 9),
            *make_fixes_with_gaps(2, *[20] * 8),
            *make_fixes_with_gaps(3, *[7] * 9),
        ),
        "ghost_mmsi host_mmsi n_fixes n_echoed",
        [(2, 1, 9, 5), (2, 3, 9, 1)],
    ),
    "reporting_gaps": QueryCase(
        over(
            *make_fixes_with_gaps(1, 120, 121, sog=1.0),
            *make_fixes_with_gaps(2, 121, sog=45.0),
            *make_fixes_with_gaps(3, 121, sog=0.99),
            *make_fixes_with_gaps(4, 121, sog=45.01),
        ),
        "mmsi gap_start gap_sec",
        [(1, timestamp_at(120), 121), (2, timestamp_at(0), 121)],
    ),
    "last_signal_causes": QueryCase(
        over(
            *(make_fix(mmsi, 0) for mmsi in range(1, 6)),
            make_fix(1, 0, sog=0.0),
            make_fix(2, NEW_YEAR, sog=0.0),
            make_fix(3, NEW_YEAR - 1, sog=0.99),
            make_fix(4, DAY, north=92_550),
            make_fix(5, DAY, sog=1.0, name="PILOT"),
        ),
        "mmsi cause",
        [
            (1, "silent"),
            (2, "month_end"),
            (3, "slowed"),
            (4, "left_area"),
            (5, "other"),
        ],
    ),
    "voyage_history": QueryCase(
        over(
            static_reports=make_destination_reports(
                (0, "Ystad"),
                (0, " rønne"),
                (5, "unknown"),
                (9, "RØNNE "),
                (10, "Ystad"),
            )
        ),
        "valid_from valid_to destination n_reports",
        [
            (timestamp_at(0), timestamp_at(10), "RØNNE", 2),
            (timestamp_at(10), None, "YSTAD", 1),
        ],
    ),
    "fixes_with_voyage": QueryCase(
        over(
            *make_fixes_with_gaps(1, 1, 8, 1),
            static_reports=make_destination_reports((1, "A"), (1, "B"), (10, None)),
        ),
        "fix_id report_id age_sec destination",
        [(1, None, None, None), (2, 2, 0, "B"), (3, 2, 8, "B"), (4, 3, 0, None)],
    ),
    "verify_collisions": QueryCase(
        over(
            *(row for mmsi in (1, 3, 5) for row in make_vessel_pair(mmsi, 10)),
            *make_fixes_outside_area(1, {-1: 9.0, 60: 0.0}),
            *make_fixes_outside_area(2, {61: 0.99}),
            *make_fixes_outside_area(3, {-601: 9.0, 600: 1.0}),
            *make_fixes_outside_area(4, {-600: 9.0, -5: 10.0, -4: 45.01, 100: 7.5}),
            *make_fixes_outside_area(5, {-9: 45.0, 100: 43.01}),
            *make_fixes_outside_area(6, {-9: 0.0, 601: 0.0}),
        ),
        "mmsi sog_before sog_after outcome",
        [
            (1, 9.0, None, "silent"),
            (2, None, 0.99, "stopped"),
            (3, None, 1.0, "unknown"),
            (4, 9.5, 7.5, "slowed"),
            (5, 45.0, 43.01, "sailed_on"),
            (6, 0.0, None, "unknown"),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all cases concurrently, since a single case leaves most cores idle."""

    def run_case(name: str, data_dir: str):
        return (
            QUERIES[name](spark, data_dir).select(CASES[name].columns.split()).toArrow()
        )

    with ThreadPoolExecutor(max_workers=8) as pool:
        yield {
            name: pool.submit(
                run_case,
                name,
                write_tables(tmp_path_factory.mktemp(name), **case.tables),
            )
            for name, case in CASES.items()
        }


@pytest.mark.parametrize("name", CASES)
def test_query_boundary_values(name, results):
    assert_rows_equal(results[name].result(), CASES[name].expected)
