"""Data quality checks on raw daily file lines, given as ``file_name``, ``line_no`` and ``line``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from keelgap.functions import rules
from keelgap.sources import daily_files
from keelgap.sources.daily_files import CELLS
from keelgap.storage.workspace import create_local_table

# Placeholders that the source uses for missing values.
PLACEHOLDERS = ("Unknown", "Undefined", "Unknown value")


def with_rejection_reason(lines: DataFrame) -> DataFrame:
    """Parse report lines into typed columns and add a rejection ``reason``, null for valid rows."""
    reports = daily_files.typed(daily_files.split_lines(lines))
    return reports.withColumn("reason", rules.rejection_reason())


def repair_decimal_commas(lines: DataFrame) -> DataFrame:
    """Return only the lines with decimal commas, parsed with the comma as the decimal separator."""
    quoted_rows = daily_files.split_lines(lines.filter(col("line").contains('"')))
    return daily_files.typed(
        quoted_rows.filter(daily_files.has_decimal_comma()), decimal_comma=True
    )


def profile_columns(lines: DataFrame) -> DataFrame:
    """Return each column's non-null, null, placeholder and distinct counts, and its maximum length."""
    value_counts = (
        daily_files.split_lines(lines)
        .selectExpr(f"posexplode(array({', '.join(CELLS)})) AS (nth, value)")
        .groupBy("nth", "value")
        .count()
    )
    zero_counts = create_local_table(
        lines.sparkSession,
        [(index, None, 0) for index in range(len(CELLS))],
        value_counts.schema,
    )
    return (
        value_counts.union(zero_counts)
        .groupBy(expr("nth + 1 AS cell_no"))
        .agg(
            expr("sum(if(value IS NULL, 0, count)) AS n_filled"),
            expr("sum(if(value IS NULL, count, 0)) AS n_empty"),
            expr(f"sum(if(value IN {PLACEHOLDERS}, count, 0)) AS n_unknown"),
            expr("count(value) AS n_distinct"),
            expr("max(length(value)) AS max_length"),
        )
    )
