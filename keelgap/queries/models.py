"""Queries that train a model. Those with held-out data also log and save evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession

from keelgap.learning import (
    TrainingResult,
    forecast,
    lanes,
    ship_types,
    unusual,
    verdicts,
)
from keelgap.operators import cleaning
from keelgap.queries.inputs import (
    load_tracks_with_spikes,
    build_default_detection,
    load_valid_fixes,
    load_valid_tracks,
)
from keelgap.sinks import figures
from keelgap.sources.tables import read_table
from keelgap.storage.workspace import new_folder


def _report_predictions(result: TrainingResult, label: str) -> DataFrame:
    spark = result.predictions.sparkSession
    figures.report_metrics(spark, new_folder(spark, label), result.quality)
    return result.predictions


def learn_collision_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier verdicts and predict the collision probability of each later incident."""
    incidents_df = read_table(spark, data_dir, "incidents")
    return _report_predictions(
        verdicts.classify_incidents(incidents_df, load_valid_fixes(spark, data_dir)),
        "verdicts",
    )


def learn_ship_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each vessel's ship type from its movement features."""
    return _report_predictions(
        ship_types.classify_ship_types(*load_valid_tracks(spark, data_dir)),
        "ship_types",
    )


def learn_position_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier days and forecast the positions of moving vessels five minutes ahead."""
    return _report_predictions(
        forecast.train_and_forecast(build_default_detection(spark, data_dir).moving),
        "forecast",
    )


def learn_traffic_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 16 main traffic lanes by clustering on position and direction."""
    return lanes.cluster_lanes(
        lanes.build_lane_features(build_default_detection(spark, data_dir).moving)
    )


def learn_unusual_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ten-minute segments under way, in any area, by how anomalous they are locally."""
    fixes_df, _ = load_tracks_with_spikes(spark, data_dir)
    return unusual.rank_anomalous_segments(
        cleaning.filter_under_way(fixes_df.filter("NOT is_spike"))
    )
