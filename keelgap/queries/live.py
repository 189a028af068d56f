"""Queries that rebuild a live table by replaying the stored fixes as a stream."""

from pyspark.sql import DataFrame, SparkSession

from keelgap.sources import replay
from keelgap.sources.tables import read_fixes, read_table
from keelgap.storage.workspace import new_folder, temporary_folder
from keelgap.streaming.area_counts import AreaCounts
from keelgap.streaming.encounters import LiveEncounters, ProximityAlerts
from keelgap.streaming.live_table import LiveTable
from keelgap.streaming.sessions import SilenceAlerts, Trips
from keelgap.streaming.vessels import LatestPositions, ScreenedFixes

# Number of replay batches. The streaming job stops after each batch and resumes for the next.
_DELIVERIES = 2


def _replay_stream(table: LiveTable, data_dir: str) -> DataFrame:
    spark = table.spark
    with temporary_folder(spark, "feed") as feed_dir:
        replay.stage_fixes(
            read_fixes(spark, data_dir), f"{feed_dir}/staged", _DELIVERIES
        )
        for _ in replay.deliver(
            spark, f"{feed_dir}/staged", f"{feed_dir}/inbox", _DELIVERIES
        ):
            table.catch_up(replay.stream_fixes(spark, f"{feed_dir}/inbox"))
    return table.read()


def stream_screen_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each fix on arrival as ok, invalid, late, repeat or jump."""
    return _replay_stream(
        ScreenedFixes(spark, new_folder(spark, "screening")), data_dir
    )


def stream_latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known position and name of each vessel."""
    return _replay_stream(
        LatestPositions(spark, new_folder(spark, "positions")), data_dir
    )


def stream_proximity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each minute two moving vessels in the area are within contact range."""
    return _replay_stream(
        ProximityAlerts(spark, new_folder(spark, "proximity")), data_dir
    )


def stream_ranked_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scored encounters, updated as new or late reports arrive."""
    return _replay_stream(
        LiveEncounters(spark, new_folder(spark, "encounters")), data_dir
    )


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a vessel under way in the area stops reporting for 30 minutes."""
    return _replay_stream(SilenceAlerts(spark, new_folder(spark, "silence")), data_dir)


def stream_voyage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each vessel's time under way into trips, splitting on gaps over 30 minutes."""
    return _replay_stream(Trips(spark, new_folder(spark, "trips")), data_dir)


def stream_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fixes and vessels per watch area over a sliding one-hour window."""
    areas_df = read_table(spark, data_dir, "watch_areas")
    return _replay_stream(
        AreaCounts(spark, new_folder(spark, "area_counts"), areas_df), data_dir
    )
