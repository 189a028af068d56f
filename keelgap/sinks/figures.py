"""Reporting of job quality metrics."""

import json
import logging

from pyspark.sql import SparkSession

from keelgap.storage.files import Folder

FILE_NAME = "quality.json"

log = logging.getLogger(__name__)


def report_metrics(
    spark: SparkSession, output_dir: str, metrics: dict[str, float | None]
) -> None:
    """Log the metrics and write them as JSON to the job's output directory."""
    metrics_json = json.dumps(metrics, indent=2)
    Folder(spark, output_dir).write_text(FILE_NAME, f"{metrics_json}\n")
    log.info("%s/%s: %s", output_dir, FILE_NAME, metrics_json)
