"""Publish a run's tables and map layers to one directory, with a manifest of the outputs.

Each output is a :class:`VersionedTable` with a fixed name. A rerun, including after an
interruption, overwrites its rows and leaves the rest of the directory untouched.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from keelgap.operators import event_tracks, naming, voyages
from keelgap.operators.contacts import PAIR_KEYS
from keelgap.operators.incidents import explode_incident_vessels
from keelgap.plans import validation
from keelgap.plans.detection import Detection
from keelgap.settings import DEFAULTS, Settings
from keelgap.sources.tables import read_fixes, read_table
from keelgap.storage.versioned import publish
from keelgap.storage.workspace import materialise, scratch

MANIFEST = "manifest"
POINT_COLUMNS = (
    "fix_id",
    "mmsi",
    "label",
    "ts",
    "offset_sec",
    "lat",
    "lon",
    "sog",
    "cog",
    "speed_band",
)
TRACK_KEYS = (*PAIR_KEYS, "mmsi")


def publish_all(
    spark: SparkSession, data_dir: str, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write all outputs and return the manifest, running cleaning and detection only once."""
    outputs = {}
    with scratch(spark), Detection.over(
        read_fixes(spark, data_dir), settings
    ).kept() as detection:
        events = materialise(detection.events(), "events")
        incidents = explode_incident_vessels(read_table(spark, data_dir, "incidents"))
        outputs["events"] = write_events(detection.top_events(events), output_dir)
        outputs["points"] = write_points(incidents, detection, output_dir)
        encounters = event_tracks.event_vessels(events, PAIR_KEYS, "collision_ts")
        outputs["lines"], outputs["starts"] = write_lines(
            encounters, detection, output_dir
        )
        reports = read_table(spark, data_dir, "static_reports")
        outputs["voyages"] = write_voyages(reports, output_dir)
        lines = read_table(spark, data_dir, "report_lines")
        outputs["accepted"], outputs["rejected"] = validation.validate(
            lines, output_dir
        )
    entries = (_manifest_entry(name, output_df) for name, output_df in outputs.items())
    return publish(
        reduce(DataFrame.union, entries).coalesce(1), f"{output_dir}/{MANIFEST}"
    )


def write_events(top_events: DataFrame, output_dir: str) -> DataFrame:
    """Write and return ``events``: the likeliest collisions, with a placeholder for null names."""
    return publish(
        top_events.fillna(naming.UNLISTED_NAME).coalesce(1), f"{output_dir}/events"
    )


def write_points(
    incidents: DataFrame, detection: Detection, output_dir: str
) -> DataFrame:
    """Write and return ``points``: each involved vessel's fixes around the time of an incident."""
    names = naming.get_first_reported_names(detection.cleaned)
    points = event_tracks.track_points(
        incidents, detection.cleaned, names, detection.settings
    )
    return publish(points.select("incident_id", *POINT_COLUMNS), f"{output_dir}/points")


def write_lines(
    encounters: DataFrame, detection: Detection, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write and return ``lines`` and ``starts``: each encounter's tracks and their start points."""
    window_seconds = detection.settings.track_seconds
    fixes = event_tracks.fixes_around(
        encounters, detection.cleaned, -window_seconds, window_seconds
    )
    lines = publish(event_tracks.track_lines(fixes, TRACK_KEYS), f"{output_dir}/lines")
    starts = lines.select(*TRACK_KEYS, "start_ts", "start_lat", "start_lon")
    return lines, publish(starts, f"{output_dir}/starts")


def write_voyages(static_reports: DataFrame, output_dir: str) -> DataFrame:
    """Write and return ``voyages``: each vessel's declared destinations with validity periods."""
    return publish(
        voyages.build_destination_history(static_reports), f"{output_dir}/voyages"
    )


def _manifest_entry(name: str, output_df: DataFrame) -> DataFrame:
    """Build a manifest row with a written table's name, path, row count and vessel count."""
    mmsi_columns = [column for column in ("mmsi",) if column in output_df.columns] or [
        column for column in PAIR_KEYS if column in output_df.columns
    ]
    exploded = output_df.selectExpr(
        f"posexplode(array({', '.join(mmsi_columns) or 0})) AS (nth, vessel)"
    )
    return exploded.select(
        lit(name).alias("output_name"),
        lit(name).alias("path"),
        expr("count_if(nth = 0) AS n_rows"),
        expr("count(DISTINCT vessel)" if mmsi_columns else "bigint(NULL)").alias(
            "n_vessels"
        ),
    )
