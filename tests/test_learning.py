"""Tests for model quality on held-out data, reproducibility and handling of minimal input."""

import json
import math
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pytest

from keelgap.learning import forecast, lanes, ship_types, unusual, verdicts
from keelgap.queries import models, plain_sql
from keelgap.queries.inputs import (
    build_default_detection,
    load_valid_fixes,
    load_valid_tracks,
)
from keelgap.sources.tables import read_table
from tests.building import timestamp_at, make_fix, make_dataframe, assign_fix_ids
from tests.comparing import (
    run_query,
    assert_rows_equal,
    assert_tables_equal,
    connect_duckdb,
    to_sorted_rows,
)

DAY = 86_400


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return f"{data_root}/sf0.1"


def test_verdict_model_ranks_held_out_collisions_higher_without_label_leakage(
    spark, sample
):
    incidents = read_table(spark, sample, "incidents")
    valid_df = load_valid_fixes(spark, sample)
    result = verdicts.classify_incidents(incidents, valid_df)
    probabilities = dict(to_sorted_rows(result.predictions))
    is_test = incidents.ts >= datetime(2021, 12, 22, tzinfo=UTC)
    test_labels = to_sorted_rows(
        incidents.filter(is_test).select("incident_id", "verdict")
    )
    assert probabilities.keys() == dict(test_labels).keys()

    positives = np.array(
        [probabilities[id_] for id_, verdict in test_labels if verdict == "collision"]
    )
    negatives = np.array(
        [
            probabilities[id_]
            for id_, verdict in test_labels
            if verdict not in (None, "collision")
        ]
    )
    roc_auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert result.quality["roc_auc"] == pytest.approx(roc_auc)
    assert roc_auc >= 0.8

    relabelled_df = incidents.filter(is_test).replace("collision", "routine", "verdict")
    rerun = verdicts.classify_incidents(
        relabelled_df.union(incidents.filter(~is_test)), valid_df.repartition(5)
    )
    assert_tables_equal(rerun.predictions, result.predictions)


@pytest.mark.parametrize(
    ("verdict", "chance"), [("collision", 1), ("routine", 0), (None, 0)]
)
def test_verdict_prediction_is_constant_with_fewer_than_two_training_classes(
    spark, data, verdict, chance
):
    incidents = [
        {"incident_id": 1, "ts": timestamp_at(0), "verdict": verdict},
        {"incident_id": 2, "ts": timestamp_at(10 * DAY)},
        {"incident_id": 3, "ts": None, "verdict": "near_miss"},
    ]
    assert_rows_equal(
        models.learn_collision_verdict(spark, data(incidents=incidents)), [(2, chance)]
    )


def test_ship_type_model_beats_majority_class_baseline(spark, sample):
    valid_df, tracks = load_valid_tracks(spark, sample)
    result = ship_types.classify_ship_types(valid_df, tracks)
    vessels = to_sorted_rows(result.predictions)
    is_correct = [
        label == predicted
        for _, label, is_held_out, predicted in vessels
        if is_held_out and label
    ]
    assert len(vessels) == valid_df.select("mmsi").distinct().count()
    assert all(
        is_held_out == (mmsi % 5 == 0) and predicted
        for mmsi, _, is_held_out, predicted in vessels
    )
    assert result.quality["accuracy"] == pytest.approx(np.mean(is_correct))
    assert result.quality["accuracy"] >= result.quality["accuracy_of_commonest"] + 0.25
    assert_rows_equal(
        ship_types.classify_ship_types(valid_df.repartition(5), tracks).predictions,
        vessels,
    )


def test_ship_type_training_excludes_held_out_labels_and_writes_metrics(spark, data):
    missing_values = {"ship_type": "Undefined", "sog": None, "cog": None}
    fixes = assign_fix_ids(
        make_fix(5, 0, ship_type="Tug"), make_fix(6, 0, **missing_values)
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("*/quality.json"))
    predictions = models.learn_ship_type(spark, data(fixes=fixes))
    assert_rows_equal(predictions, [(5, "Tug", True, None), (6, None, False, None)])
    [metrics_path] = set(checkpoint_dir.glob("*/quality.json")) - existing_paths
    assert json.loads(metrics_path.read_text())["n_held_out"] == 1


def test_forecast_covers_all_held_out_cases_and_is_no_worse_than_dead_reckoning(
    spark, sample
):
    result = forecast.train_and_forecast(build_default_detection(spark, sample).moving)
    cases = run_query(
        connect_duckdb(sample),
        f"""WITH moving AS ({plain_sql.render_statement("moving_fixes")}),
            starts AS (
                SELECT * FROM moving WHERE cog >= 0 AND cog < 360 AND ts >= '2021-12-22'
                QUALIFY row_number() OVER (
                    PARTITION BY mmsi, floor(epoch(ts) / 600) ORDER BY ts, fix_id) = 1)
            SELECT s.fix_id, s.mmsi, (epoch(t.ts) - epoch(s.ts))::INT AS horizon
            FROM starts s ASOF JOIN moving t ON t.mmsi = s.mmsi AND epoch(s.ts) + 300 <= epoch(t.ts)
            WHERE horizon <= 330""",
    )
    assert_rows_equal(
        result.predictions.dropna().drop("pred_lat", "pred_lon"), to_sorted_rows(cases)
    )
    assert (
        result.quality["mean_error_m"]
        <= 1.02 * result.quality["mean_error_holding_on_m"]
    )


def test_forecast_learns_turn_in_shipping_lane(spark):
    """Every vessel starts at the same position heading north, then turns towards the east."""
    start_times = [hour * 3600 for hour in range(60)] + [10 * DAY]
    fixes = []
    for mmsi, start in enumerate(start_times, 1):
        fixes += [
            make_fix(mmsi, start),
            make_fix(mmsi, start + 300, north=1000, east=900),
        ]
    metrics = forecast.train_and_forecast(
        make_dataframe(spark, assign_fix_ids(*fixes))
    ).quality
    assert metrics["n_cases"] == 1
    assert metrics["mean_error_m"] < metrics["mean_error_holding_on_m"] / 10


def test_lane_clusters_cover_all_points_and_explain_most_variance(spark, sample):
    moving_df = build_default_detection(spark, sample).moving
    clusters = np.array(
        to_sorted_rows(lanes.cluster_lanes(lanes.build_lane_features(moving_df)))
    )
    fixes = run_query(connect_duckdb(sample), "steered_fixes")
    lat, lon, cog = (fixes[name].to_numpy() for name in ("lat", "lon", "cog"))
    direction = 20 * np.sin(np.radians(cog)), 20 * np.cos(np.radians(cog))
    points = np.column_stack(
        [(lon - 14.245) * 63.42, (lat - 55.225) * 111.2, *direction]
    )
    squared_distances = ((points[:, None] - clusters[:, 1:5]) ** 2).sum(axis=2)

    assert list(clusters[:, 0]) == list(range(1, 17))
    assert list(clusters[:, 5]) == list(np.bincount(squared_distances.argmin(axis=1)))
    assert clusters[:, 6] == pytest.approx(
        np.bincount(squared_distances.argmin(axis=1), squared_distances.min(axis=1))
    )
    assert clusters[:, 6].sum() <= 0.2 * ((points - points.mean(axis=0)) ** 2).sum()
    rerun = lanes.cluster_lanes(lanes.build_lane_features(moving_df.repartition(5)))
    assert np.array(to_sorted_rows(rerun)) == pytest.approx(clusters)


@pytest.mark.parametrize(("n_distinct", "n_lanes"), [(1, 1), (3, 3), (20, 16)])
def test_lane_count_is_capped_by_distinct_point_count(spark, n_distinct, n_lanes):
    distinct_fixes = [make_fix(1, 0, north) for north in range(n_distinct)]
    fixes = make_dataframe(
        spark, [*distinct_fixes, *distinct_fixes, make_fix(1, 0, cog=360.0)]
    )
    counts = [
        row.n_fixes
        for row in lanes.cluster_lanes(lanes.build_lane_features(fixes)).collect()
    ]
    assert (len(counts), sum(counts)) == (n_lanes, 2 * n_distinct)


def test_wrong_way_segments_rank_most_anomalous_even_if_repeated_by_one_vessel(spark):
    normal = [make_fix(mmsi, 0) for mmsi in range(1, 31)]
    wrong_way = [make_fix(50, day * DAY, cog=180.0) for day in range(10)] * 50
    isolated = [make_fix(60, 0, north=50_000), make_fix(61, 0, cog=None)]
    segments = unusual.rank_anomalous_segments(
        make_dataframe(spark, normal + wrong_way + isolated)
    )
    ranked = to_sorted_rows(segments.select("unusual_rank", "mmsi", "surprise_bits"))
    assert [mmsi for _, mmsi, _ in ranked] == [50] * 10 + [60, *range(1, 31)]
    assert ranked[10] == (11, 60, pytest.approx(math.log2(60), abs=0.001))
    assert ranked[-1][2] < 0.2


def test_wrong_way_date_line_crossing_ranks_first(spark, data):
    def make_crossing(mmsi: int, lons: tuple, cog: float) -> list[dict]:
        return [
            make_fix(
                mmsi, 100 * DAY + 30 * i, lat=-40.0, lon=lon, cog=cog, name="PILOT"
            )
            for i, lon in enumerate(lons)
        ]

    eastbound = [
        row
        for mmsi in range(1, 31)
        for row in make_crossing(mmsi, (179.999, -179.998), 90.0)
    ]
    data_dir = data(
        fixes=assign_fix_ids(
            *eastbound, *make_crossing(50, (-179.998, 179.999), 270.0), make_fix(60, 0)
        )
    )
    ranked = models.learn_unusual_movement(spark, data_dir)
    assert ranked.count() == 32
    assert_rows_equal(
        ranked.filter("unusual_rank = 1").select("mmsi", "mean_lon"), [(50, -179.9995)]
    )
