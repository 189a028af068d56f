"""Validate lines from the daily files, splitting them into accepted fixes and quarantined lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keelgap.operators import line_checks
from keelgap.storage.versioned import publish
from keelgap.storage.workspace import cached


def validate(lines: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write each line to either the ``accepted`` or the ``rejected`` table and return both.

    Accepted lines become typed fixes. Rejected lines keep their raw text and get a ``reason``.
    """
    text_if_rejected = expr("if(reason IS NULL, NULL, line)")
    with cached(
        line_checks.with_rejection_reason(lines).withColumn("line", text_if_rejected)
    ) as checked_lines:
        accepted = checked_lines.filter("reason IS NULL").drop("reason", "line")
        rejected = checked_lines.dropna(subset="reason").select(
            "file_name", "line_no", "reason", "line"
        )
        return (
            publish(accepted, f"{output_dir}/accepted"),
            publish(rejected, f"{output_dir}/rejected"),
        )
