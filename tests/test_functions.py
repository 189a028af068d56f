"""Tests for column expressions."""

import math
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from keelgap.functions import clock, geo, rules
from keelgap.functions.numbers import to_millimetres, round_half_up
from keelgap.settings import Reach, SearchArea, Settings
from tests.building import make_fix, make_dataframe, assign_fix_ids
from tests.comparing import assert_rows_equal

HALF_CIRCUMFERENCE_KM = math.pi * geo.EARTH_RADIUS_KM


def evaluate(spark, *columns):
    return spark.range(1).select(*(c.alias(f"c{i}") for i, c in enumerate(columns)))


def test_distance_handles_date_line_pole_and_antipodes(spark):
    distances = evaluate(
        spark,
        geo.distance_km(55.0, 14.0, 56.0, 14.0),
        geo.distance_km(0.0, 179.5, 0.0, -179.5),
        geo.distance_km(89.5, 0.0, 89.5, 180.0),
        geo.distance_m(10.0, 180.0, 10.0, -180.0) < 1e-6,
        F.abs(geo.distance_km(-87.5, 0.0, 87.5, 180.0) - HALF_CIRCUMFERENCE_KM) < 0.001,
        geo.distance_km("NULL", 0.0, 1.0, 1.0),
    )
    km_per_degree = HALF_CIRCUMFERENCE_KM / 180
    assert_rows_equal(
        distances, [(km_per_degree, km_per_degree, km_per_degree, True, True, None)]
    )


def test_angles_and_longitudes_use_shortest_arc(spark):
    values = evaluate(
        spark,
        geo.angle_between(350, 10),
        geo.angle_between(10, 350),
        geo.angle_between(0, 180),
        geo.angle_between("NULL", 5),
        geo.mid_longitude(179.0, -177.0),
        geo.mid_longitude(10.0, 20.0),
        geo.metres_east(179.5, -179.5, 60.0),
    )
    assert_rows_equal(
        values, [(20, 20, 180, None, -179, 15, geo.METRES_PER_DEGREE / 2)]
    )


def test_days_and_periods_use_utc_before_and_after_epoch(spark):
    timestamps = spark.sql(
        "SELECT timestamp_seconds(s) AS ts FROM VALUES (-1), (1639362449) AS t(s)"
    )
    assert_rows_equal(
        timestamps.select(
            clock.utc_day(), clock.period_start("ts", 60), clock.format_utc("ts")
        ),
        [
            (
                date(1969, 12, 31),
                datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
                "1969-12-31 23:59:59",
            ),
            (
                date(2021, 12, 13),
                datetime(2021, 12, 13, 2, 27, tzinfo=UTC),
                "2021-12-13 02:27:29",
            ),
        ],
    )


def test_round_half_up_matches_spark_round(spark):
    rng = random.Random(0)
    ties = [n / 1000 for n in range(-3005, 3005, 10)]
    random_values = [
        rng.randint(0, 500) / 10 - rng.randint(0, 50_000) / 1000 for _ in range(2000)
    ]
    df = spark.createDataFrame(
        [(x,) for x in [*ties, *random_values, 1e308, None]], "x double"
    )
    assert df.filter(~round_half_up("x", 2).eqNullSafe(F.round("x", 2))).isEmpty()
    assert_rows_equal(
        evaluate(spark, to_millimetres(1.0004), to_millimetres(1.0006)), [(1000, 1001)]
    )


def test_speed_bands_include_upper_bound(spark):
    bands = {None: "blue", 0.1: "darkblue", 1.0: "red", 5.0: "orange", 12.0: "yellow"}
    bands[12.1] = "green"
    fixes = make_dataframe(spark, [make_fix(1, 0, sog=sog) for sog in bands])
    assert_rows_equal(
        fixes.select(rules.speed_colour(), "sog"),
        [(colour, sog) for sog, colour in bands.items()],
    )


def test_search_area_can_span_date_line(spark):
    fixes = assign_fix_ids(
        *(make_fix(1, 0, lat=51.8, lon=lon) for lon in (179.8, -179.9, -179.0, 0.0))
    )
    in_area_df = make_dataframe(spark, fixes).filter(
        rules.in_area(SearchArea(51.8, 179.95, 20.0))
    )
    assert_rows_equal(in_area_df.select("fix_id"), [(1,), (2,)])


def test_service_words_are_matched_literally(spark):
    fixes = make_dataframe(
        spark,
        assign_fix_ids(make_fix(1, 0, name="t.g 1"), make_fix(1, 0, name="TUG 1")),
    )
    matched_df = fixes.filter(rules.is_service_craft(Settings(service_words=("t.g",))))
    assert_rows_equal(matched_df.select("fix_id"), [(1,)])
    assert fixes.filter(rules.is_service_craft(Settings(service_words=()))).isEmpty()


@pytest.mark.parametrize(
    "build",
    [
        lambda: SearchArea(lat=91.0),
        lambda: SearchArea(radius_km=0.0),
        lambda: Reach(metres=0.0, seconds=30),
        lambda: Settings(first_day=date(2022, 1, 1)),
        lambda: Settings(top_n=0),
    ],
)
def test_invalid_settings_raise_value_error(build):
    with pytest.raises(ValueError):
        build()
