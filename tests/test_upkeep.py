"""Tests that stored tables reach the same state regardless of batching, replays and interruptions."""

from keelgap.plans.encounter_store import EncounterStore, diff_pairs
from keelgap.plans.fix_store import FixStore
from keelgap.sources.tables import read_table
from tests.building import make_fix, make_dataframe, assign_fix_ids
from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.measuring import rows_shuffled_by_stage
from tests.stopping import stopped_at_write

DAY = 86_400


def test_fixes_are_stored_in_track_order_and_shuffled_once_per_refresh(spark, tmp_path):
    moored = [
        make_fix(9 - seconds % 3, seconds, north=5000, sog=0.0)
        for seconds in range(300)
    ]
    rows = assign_fix_ids(*moored, make_fix(1, 0), make_fix(2, 0, north=10))
    fix_store = FixStore(spark, tmp_path / "fixes")
    fix_store.create(make_dataframe(spark, rows))
    stored_rows = fix_store.read().select("mmsi", "ts").collect()
    assert stored_rows == sorted(stored_rows)

    encounter_store = EncounterStore(fix_store.table, tmp_path)
    assert rows_shuffled_by_stage(spark, encounter_store.refresh).count(len(rows)) == 1
    assert_rows_equal(encounter_store.table.read().select("mmsi_a", "mmsi_b"), [(1, 2)])


def test_late_fix_weeks_from_encounter_updates_score_without_rewriting_encounter_day(
    spark, tmp_path
):
    def apply_delivery(
        delivery_id: int, fix_id: int, row: dict, withdrawn: bool = False
    ) -> list[tuple]:
        before_df = encounter_store.table.read()
        delivery = row | {
            "delivery_id": delivery_id,
            "fix_id": fix_id,
            "withdrawn": withdrawn,
        }
        fix_store.apply(make_dataframe(spark, [delivery], "late_fixes"))
        with stopped_at_write(delivery_id):
            encounter_store.refresh()
        encounter_store.refresh()
        changes_df = diff_pairs(before_df, encounter_store.table.read())
        return [
            tuple(row)
            for row in changes_df.select("change", "old_score", "new_score").collect()
        ]

    fix_store = FixStore(spark, tmp_path / "fixes")
    fix_store.create(
        make_dataframe(
            spark,
            assign_fix_ids(
                make_fix(1, 0), make_fix(2, 0, north=10), make_fix(2, 100, north=900)
            ),
        )
    )
    encounter_store = EncounterStore(fix_store.table, tmp_path)
    encounter_store.refresh()
    [encounter_day] = fix_store.table.version().folders

    assert apply_delivery(1, 10, make_fix(1, 15 * DAY)) == [("changed", 150, 50)]
    assert apply_delivery(2, 11, make_fix(1, -10 * DAY, cog=90.0)) == [
        ("changed", 50, 60)
    ]
    assert encounter_day not in fix_store.table.version().changed_since(1)
    assert apply_delivery(3, 1, {}, withdrawn=True) == [("removed", 60, None)]


def test_late_fix_affects_contact_across_two_day_boundaries(spark, tmp_path):
    """The late fix makes the next day's first fix a jump, so that day's last fix is no longer a turn."""
    first_midnight = DAY // 2
    second_midnight = DAY // 2 + DAY
    turning_fixes = [
        make_fix(1, first_midnight + 10, cog=90.0),
        make_fix(1, second_midnight - 5),
        make_fix(1, second_midnight + 500),
    ]
    partner_fixes = [
        make_fix(2, second_midnight + 5, north=10),
        make_fix(2, second_midnight + 900),
    ]
    fix_store = FixStore(spark, tmp_path / "fixes")
    fix_store.create(
        make_dataframe(spark, assign_fix_ids(*turning_fixes, *partner_fixes))
    )
    encounter_store = EncounterStore(fix_store.table, tmp_path)
    encounter_store.refresh()
    assert_rows_equal(
        encounter_store.table.read().select("danger_score"), [(50 + 40 - 30,)]
    )

    distant_fix = make_fix(
        1, first_midnight - 10, north=50_000, fix_id=9, delivery_id=1, withdrawn=False
    )
    fix_store.apply(make_dataframe(spark, [distant_fix], "late_fixes"))
    encounter_store.refresh()
    assert_rows_equal(encounter_store.table.read().select("danger_score"), [(50 - 30,)])


def test_single_vessel_batch_rescores_only_affected_pairs(spark, tmp_path, monkeypatch):
    fix_store = FixStore(spark, tmp_path / "fixes")
    three_pairs = (make_fix(mmsi, 0, 1000 * (mmsi // 2)) for mmsi in range(2, 8))
    fix_store.create(make_dataframe(spark, assign_fix_ids(*three_pairs)))
    encounter_store = EncounterStore(fix_store.table, tmp_path)
    encounter_store.refresh()

    rescored_pairs = []
    original_sync = encounter_store.table.sync

    def sync_spy(rows, scope, **notes):
        rescored_pairs.extend(to_sorted_rows(rows.select("mmsi_a", "mmsi_b")))
        original_sync(rows, scope, **notes)

    monkeypatch.setattr(encounter_store.table, "sync", sync_spy)
    previous_day_fix = make_fix(4, -DAY, fix_id=20, delivery_id=1, withdrawn=False)
    fix_store.apply(make_dataframe(spark, [previous_day_fix], "late_fixes"))
    encounter_store.refresh()
    assert rescored_pairs == [(4, 5)]
    stored_df = encounter_store.table.read().select("mmsi_a", "danger_score")
    assert_rows_equal(stored_df, [(2, 150), (4, 120), (6, 150)])
