"""Queries for maps: tracks around events, and traffic on a grid.

Layers that grow with the data are written as tables, under ``output_dir`` if one is given.
Use ``sinks.map_layers`` to convert any subset of them to GeoJSON.
"""

from pyspark.sql import DataFrame, SparkSession

from keelgap.functions import rules
from keelgap.operators import cleaning, density, naming
from keelgap.operators import event_tracks as tracks
from keelgap.operators.contacts import PAIR_KEYS
from keelgap.operators.incidents import explode_incident_vessels
from keelgap.plans import publication
from keelgap.plans.detection import Detection
from keelgap.queries.inputs import build_default_detection, load_valid_fixes
from keelgap.sources.tables import read_fixes, read_table
from keelgap.storage.workspace import materialise, new_folder


def _encounters(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Detection]:
    """Return both vessels of each encounter and a ``Detection`` restricted to those vessels."""
    passes_df = build_default_detection(spark, data_dir).closest_passes()
    vessels_df = materialise(
        tracks.event_vessels(passes_df, PAIR_KEYS, "least(ts_a, ts_b)"), "encounters"
    )
    return vessels_df, Detection.over(read_fixes(spark, data_dir), vessels=vessels_df)


def speed_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cleaned fix a map colour based on its speed."""
    band_col = rules.speed_colour().alias("speed_band")
    return build_default_detection(spark, data_dir).cleaned.select(
        "fix_id", "mmsi", "sog", band_col
    )


def event_tracks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both vessels' fixes within ten minutes of each reported incident as a points layer."""
    vessels_df = explode_incident_vessels(read_table(spark, data_dir, "incidents"))
    detection = Detection.over(read_fixes(spark, data_dir), vessels=vessels_df)
    return publication.write_points(
        vessels_df, detection, output_dir or new_folder(spark, "layers")
    )


def track_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both vessels' fixes within ten minutes of each encounter, with labels and colours."""
    vessels_df, detection = _encounters(spark, data_dir)
    points_df = tracks.track_points(
        vessels_df,
        detection.cleaned,
        naming.get_first_reported_names(detection.cleaned),
    )
    return points_df.select(*PAIR_KEYS, *publication.POINT_COLUMNS)


def track_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both vessels' tracks around each encounter as lines and start markers."""
    layers_dir = output_dir or new_folder(spark, "layers")
    lines_df, _ = publication.write_lines(*_encounters(spark, data_dir), layers_dir)
    return lines_df


def track_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start point of each vessel's track around each encounter."""
    vessels_df, detection = _encounters(spark, data_dir)
    deduplicated_df = cleaning.deduplicate_per_second(
        detection.cleaned, detection.tracks
    )
    window_seconds = detection.settings.track_seconds
    window_fixes_df = tracks.fixes_around(
        vessels_df, deduplicated_df, -window_seconds, window_seconds
    )
    return tracks.track_starts(window_fixes_df, publication.TRACK_KEYS)


def traffic_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the month's traffic per grid cell, broken down by speed band."""
    return density.traffic_density(build_default_detection(spark, data_dir).cleaned)


def bucket_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count moving fixes and vessels in each (minute, cell) bucket and its neighbourhood."""
    return density.aggregate_neighbourhoods(
        build_default_detection(spark, data_dir).moving
    )


def anchorage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find harbours and anchorages as connected grid cells with several stationary vessels."""
    return density.find_anchorages(load_valid_fixes(spark, data_dir))
