"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest

from keelgap.operators.cleaning import filter_in_scope
from keelgap.operators.lookups import TASK_ROWS_SETTING
from keelgap.operators.sequencing import SLICE_ROWS_SETTING
from keelgap.plans.detection import Detection
from keelgap.queries import detection
from keelgap.queries.catalogue import QUERIES
from tests.building import make_fix, make_dataframe, assign_fix_ids
from tests.comparing import run_query, assert_tables_equal, connect_duckdb
from tests.measuring import collect_shuffles


def get_final_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def with_small_tasks(spark, slice_rows: int = 10**3):
    """Return a new session with two shuffle partitions and a limit of 150 fixes per task."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set(TASK_ROWS_SETTING, "150")
    session.conf.set(SLICE_ROWS_SETTING, str(slice_rows))
    return session


def make_paired_tracks(n_vessels: int) -> list[dict]:
    """Build 150 fixes per vessel, with one pair departing on parallel tracks every hour."""
    return assign_fix_ids(
        *(
            make_fix(i + 1, i // 2 * 3600 + 10 * step, north=50 * step, east=i % 2 * 40)
            for i in range(n_vessels)
            for step in range(150)
        )
    )


def test_larger_search_adds_tasks_without_extra_shuffles(spark, data):
    n_vessels = spark.sparkContext.defaultParallelism + 4
    data_dir = data(fixes=make_paired_tracks(n_vessels))
    result_df = QUERIES["encounter_geometry"](with_small_tasks(spark), data_dir)
    assert [shuffle.partitions for shuffle in collect_shuffles(result_df)] == [
        2,
        *[n_vessels] * 4,
    ]
    assert_tables_equal(
        result_df, run_query(connect_duckdb(data_dir), "encounter_geometry")
    )


def test_large_search_replicates_fixes_to_neighbouring_cells_after_shuffle(spark, data):
    fixes = make_paired_tracks(12)
    result_df = detection.score_components(with_small_tasks(spark), data(fixes=fixes))
    *_, cell_shuffle, track_shuffle = collect_shuffles(result_df)
    assert track_shuffle.rows == len(fixes)
    assert len(fixes) <= cell_shuffle.rows <= 1.25 * len(fixes)


def test_track_sizing_ignores_fixes_outside_search_period_and_bounding_box(cramped):
    outside_area = [make_fix(1, seconds, lat=10.0) for seconds in range(500)]
    last_year = [make_fix(1, seconds - 365 * 86_400) for seconds in range(500)]
    assert (
        Detection.over(
            make_dataframe(cramped, assign_fix_ids(*outside_area, *last_year))
        ).tracks.cuts
        is None
    )
