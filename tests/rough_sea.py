"""A small synthetic dataset dense in edge cases.

Vessels move within a few hundred metres, around day and month boundaries, at the centre of the
search area, on the date line and at the pole. Values fall on the rule thresholds, positions are
coarse enough to produce ties, and the data is skewed: a third of all fixes share one vessel and
one timestamp.
"""

import math
import random
from datetime import UTC, date, datetime, timedelta
from tests.building import CENTRE, assign_fix_ids, place

MIDNIGHTS = [
    datetime(*day, tzinfo=UTC)
    for day in (
        (2021, 12, 1),
        (2021, 12, 15),
        (2021, 12, 16),
        (2021, 12, 23),
        (2022, 1, 1),
    )
]
DATE_LINE = (51.8, 180.0)
FERRY_MMSI = 105
SHARED_MMSI = 501

_SPEEDS = (
    None,
    0.0,
    0.1,
    0.9,
    1.0,
    3.0,
    5.0,
    5.0,
    7.0,
    12.0,
    12.0,
    12.1,
    45.0,
    45.1,
    102.3,
)
_COURSES = (None, 0.0, 10.0, 15.0, 15.1, 30.0, 45.1, 165.0, 180.0, 350.0, 360.0)
_NAMES = (
    None,
    "",
    "  ",
    " Ærø ",
    "ALBA, II",
    "ALBA@@",
    "ALBA",
    "ALBA",
    "NORA",
    "Caesar",
    "pilot",
)
_TYPES = (None, "Undefined", "Cargo", "Tanker", "cargo")


def _fixes(rng: random.Random) -> list[dict]:
    rows = []
    for midnight in MIDNIGHTS:
        for mmsi in rng.sample(range(101, 113), 5):
            rows += _make_random_track(rng, mmsi, midnight, CENTRE)
    base_ts = MIDNIGHTS[1]
    for mmsi in (201, 202, 203):
        rows += _make_random_track(rng, mmsi, base_ts, DATE_LINE)
        rows += [
            _move_to_pole(rng, row)
            for row in _make_random_track(rng, mmsi + 100, base_ts, CENTRE)
        ]
        rows += _make_moored_track(rng, mmsi + 200, base_ts)
    for i, origin in enumerate(((55.5, 14.0), (55.0, 14.6), (55.49, 14.0))):
        times = range(-600, 600, 10 + 5 * i)
        rows += [
            _make_fix(SHARED_MMSI, base_ts, t, place(5 * t, 0, origin)) for t in times
        ]
    for mmsi in (601, 602):
        east_offset = mmsi % 2 * 40
        rows += [
            _make_fix(mmsi, base_ts, t, place(9000 + 5 * t, east_offset))
            for t in range(0, 900, 20)
        ]

    rows += [row | {"mmsi": 900 + i // 2} for i, row in enumerate(rng.sample(rows, 12))]
    rows += rng.choices(rows, k=len(rows) // 15)
    rows += [
        row | rng.choice(_make_invalid_overrides())
        for row in rng.sample(rows, len(rows) // 15)
    ]
    hot_key_fixes = [
        _make_fix(FERRY_MMSI, base_ts, 0, place(north)) for north in range(40)
    ]
    rows += rng.choices(hot_key_fixes, [40] + [1] * 39, k=len(rows) // 2)
    rng.shuffle(rows)
    return assign_fix_ids(*rows)


def _make_fix(
    mmsi: int, start: datetime, seconds: int, position: dict, **overrides
) -> dict:
    lon = (position["lon"] + 180) % 360 - 180
    defaults = {
        "mmsi": mmsi,
        "ts": start + timedelta(seconds=seconds),
        "sog": 9.7,
        "cog": 0.0,
    }
    return (
        defaults | {"lat": round(position["lat"], 5), "lon": round(lon, 4)} | overrides
    )


def _make_random_track(
    rng: random.Random, mmsi: int, midnight: datetime, origin: tuple
) -> list[dict]:
    rows = []
    seconds = -rng.randint(300, 900)
    phase = rng.uniform(0, math.tau)
    for _ in range(45):
        seconds += rng.choices(
            (0, 1, 10, 29, 30, 31, 60, 61, 120, 121, 600, 601, 1800, 1801),
            (8, 4, 40, 8, 16, 8, 6, 2, 2, 2, 0.5, 0.5, 0.3, 0.3),
        )[0]
        north = 250 * math.sin(seconds / 90 + phase)
        east = 250 * math.cos(seconds / 140 + phase)
        jump = 20_000 if rng.random() < 0.04 else 0
        overrides = {
            "sog": rng.choice(_SPEEDS),
            "cog": rng.choice(_COURSES),
            "name": rng.choice(_NAMES),
            "ship_type": rng.choice(_TYPES),
            "mobile_type": rng.choice((None, "Class A", "Class B")),
        }
        position = place(round(north, -1) + jump, east, origin)
        rows.append(_make_fix(mmsi, midnight, seconds, position, **overrides))
    return rows


def _move_to_pole(rng: random.Random, row: dict) -> dict:
    lat = 90 - rng.randint(0, 12) / 10_000
    return row | {"lat": lat, "lon": float(rng.randint(-180, 180))}


def _make_moored_track(rng: random.Random, mmsi: int, midnight: datetime) -> list[dict]:
    rows, seconds = [], -2000
    for north in (0, 0, 560, 5000, 0, 5000):
        for _ in range(9):
            seconds += rng.choices((180, 181, 900, 901), (8, 2, 2, 0.5))[0]
            position = place(north + rng.randint(-60, 60), rng.randint(-250, 250))
            rows.append(
                _make_fix(mmsi, midnight, seconds, position, sog=rng.choice((0.0, 0.9)))
            )
    return rows


def _make_invalid_overrides() -> list[dict]:
    nulls = [{name: None} for name in ("ts", "mmsi", "lat", "lon")]
    positions = [{"lat": 91.0, "lon": 181.0}, {"lat": 0.0, "lon": 0.0}, {"lat": 0.0}]
    return [*nulls, *positions, {"mmsi": 0}, {"mmsi": -1}, {"mobile_type": "class a"}]


def _simulate_deliveries(rng: random.Random, fixes: list[dict]) -> list[dict]:
    fix_ids = [
        *rng.sample(range(1, len(fixes)), 150),
        *range(len(fixes) + 1, len(fixes) + 40),
    ]
    rows = []
    for delivery_id in range(300):
        row = rng.choice(fixes)
        ts_offset = timedelta(seconds=rng.choice((0, 7, 86400, -7 * 86400)))
        rows.append(
            row
            | {"fix_id": rng.choice(fix_ids), "ts": row["ts"] and row["ts"] + ts_offset}
            | {"delivery_id": delivery_id, "delivered_at": MIDNIGHTS[-1]}
            | {"withdrawn": rng.random() < 0.3}
        )
    return rng.sample(rows, len(rows)) + rows[:20]


def _make_static_reports(rng: random.Random, fixes: list[dict]) -> list[dict]:
    texts = (
        None,
        "",
        " ",
        "Unknown",
        "unknown",
        "Undefined",
        " tølvik ",
        "TØLVIK",
        "Kestrup",
    )
    rows = [
        {"report_id": report_id, "mmsi": row["mmsi"], "ts": row["ts"]}
        | {
            name: rng.choice(texts)
            for name in ("name", "imo", "callsign", "destination")
        }
        | {f"size_{side}": rng.choice((None, 0.0, 1.0, 3.0, 9.0)) for side in "abcd"}
        | {"draught": rng.choice((None, 4.5)), "length": float(report_id)}
        for report_id, row in enumerate(rng.sample(fixes, 600))
    ]
    return rows + rows[:30]


def _make_incidents(rng: random.Random, fixes: list[dict]) -> list[dict]:
    return [
        {"incident_id": incident_id, "mmsi_a": row["mmsi"]}
        | {"mmsi_b": rng.choice((None, row["mmsi"], *range(101, 113)))}
        | {name: row[name] for name in ("ts", "lat", "lon")}
        | {"verdict": rng.choice((None, "collision", "near_miss", "Collision"))}
        for incident_id, row in enumerate(rng.sample(fixes, 50))
    ]


def _make_watch_areas() -> list[dict]:
    day = date(2021, 12, 15)
    areas = [
        ("sea", CENTRE, 50.0, None, None),
        ("sea", CENTRE, 0.12, day, day),
        ("sea", (51.8, -179.999), 1.0, None, day),
        ("sea", (89.99, 38.0), 3.0, day, None),
        ("sea", (-40.0, 10.0), 5.0, None, None),
        ("harbour", CENTRE, 0.1, day, day),
        ("harbour", CENTRE, 0.5, None, None),
        ("harbour", tuple(place(5000).values()), 0.5, None, None),
        ("anchorage", CENTRE, 0.15, None, None),
    ]
    columns = (
        "area_id",
        "kind",
        "center_lat",
        "center_lon",
        "radius_nm",
        "start_date",
        "end_date",
    )
    return [
        dict(zip(columns, (area_id, kind, *centre, *rest)))
        for area_id, (kind, centre, *rest) in enumerate(areas, 1)
    ]
