"""Shared helpers that load query inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from keelgap.operators import cleaning
from keelgap.operators.sequencing import Sequencer, track_order
from keelgap.plans.detection import Detection
from keelgap.sources.tables import read_fixes


def load_valid_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid fixes without filtering by area or date."""
    return cleaning.filter_valid(read_fixes(spark, data_dir))


def load_valid_tracks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Sequencer]:
    """Return the valid fixes and their track sequencer."""
    fixes_df = read_fixes(spark, data_dir)
    return cleaning.filter_valid(fixes_df), track_order(fixes_df)


def load_tracks_with_spikes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Sequencer]:
    """Return one valid fix per vessel and second with an ``is_spike`` flag, and the sequencer."""
    valid_df, sequencer = load_valid_tracks(spark, data_dir)
    motion_df = valid_df.select("fix_id", "mmsi", "ts", "lat", "lon", "sog", "cog")
    return (
        cleaning.with_spikes(
            cleaning.deduplicate_per_second(motion_df, sequencer), sequencer
        ),
        sequencer,
    )


def build_default_detection(spark: SparkSession, data_dir: str) -> Detection:
    """Build the collision detection pipeline over the fixes with default settings."""
    return Detection.over(read_fixes(spark, data_dir))
