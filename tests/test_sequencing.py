"""Tests that sliced series match unsliced results and that slice sizes stay bounded."""

import random

import pytest
from pyspark.sql.functions import col

from keelgap.operators import ranking
from keelgap.operators.sequencing import SLICE_ROWS_SETTING, Sequencer, track_order
from keelgap.queries import detection
from keelgap.sources.tables import read_fixes
from tests.comparing import (
    run_query,
    assert_rows_equal,
    assert_tables_equal,
    connect_duckdb,
)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return sorted (key, t, id, value) rows, skewed towards one key and with many ties on t."""
    rng = random.Random(3)
    return sorted(
        (
            rng.choice((1, 1, 1, 1, 2, i % 40)),
            rng.choice((50, rng.randint(0, 100))),
            i,
            rng.choice((None, rng.randint(0, 10_000))),
        )
        for i in range(1500)
    )


@pytest.mark.parametrize(
    "times", [range(101), (3, 4, 97)], ids=["all", "most slices empty"]
)
def test_lag_lead_running_max_and_row_number_span_slice_boundaries(
    cramped, rows, times
):
    df = cramped.createDataFrame(rows, "key long, t long, id long, value long")
    sequencer = Sequencer.measure(df, "key", ("t", "id"))
    assert sequencer.cuts is not None

    result_df = sequencer.with_neighbours(
        df.filter(col("t").isin(*times)), ["value"], ["value"]
    )
    result_df = sequencer.with_running_max(
        result_df, "most", col("value"), include_current=False
    )
    result_df = sequencer.with_row_number(result_df, "nth")

    expected = []
    for key in {row[0] for row in rows}:
        key_rows = [
            (id_, value) for k, t, id_, value in rows if k == key and t in times
        ]
        values = [None, *(value for _, value in key_rows), None]
        for row_number, (id_, _) in enumerate(key_rows, 1):
            running_max = max(
                (value for value in values[:row_number] if value is not None),
                default=None,
            )
            expected.append(
                (
                    id_,
                    values[row_number - 1],
                    values[row_number + 1],
                    running_max,
                    row_number,
                )
            )
    assert_rows_equal(
        result_df.select("id", "prev_value", "next_value", "most", "nth"), expected
    )


def test_vessel_active_all_month_is_sliced_but_has_no_bursts(spark, data_root):
    session = spark.newSession()
    data_dir = f"{data_root}/sf0.01"
    session.conf.set(SLICE_ROWS_SETTING, "400")
    sequencer = track_order(read_fixes(session, data_dir))
    assert sequencer.cuts is not None
    assert not sequencer.has_bursts
    assert_tables_equal(
        detection.scored_pairs(session, data_dir),
        run_query(connect_duckdb(data_dir), "scored_pairs"),
    )


def test_only_hot_key_of_large_input_is_sliced_by_default(spark):
    df = spark.range(3_000_000).selectExpr(
        "if(id % 3 = 0, 0, id % 50 + 1) AS key", "id"
    )
    sequencer = Sequencer.measure(df, "key", ["id"])
    slices = sequencer.sliced(df).groupBy(*sequencer.partition).count().collect()
    assert {key for key, slice_id, _ in slices if slice_id > 0} == {0}
    assert max(size for _, _, size in slices) < 200_000


def test_global_row_numbers_are_consecutive(cramped, rows):
    df = cramped.createDataFrame(rows, "key long, t long, id long, value long")
    result_df = ranking.with_global_row_number(df, [-col("t"), col("id")], "nth")
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[2]))
    assert_rows_equal(
        result_df.select("nth", "id"),
        [(i, row[2]) for i, row in enumerate(sorted_rows, 1)],
    )
