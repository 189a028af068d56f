"""Reader for daily files with arbitrary column order, resolved by name from each file's header."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id

from keelgap.operators.lookups import Lookup
from keelgap.sources import daily_files
from keelgap.sources.daily_files import FILE_NAME, TITLES
from keelgap.sources.tables import REPORT_COLUMNS
from keelgap.storage.workspace import materialise


def read_by_header(
    spark: SparkSession, pattern: str | Sequence[str], decimal_comma: bool = False
) -> DataFrame:
    """Parse each data line into the 11 typed report columns, plus ``file_name``.

    Header matching is case-insensitive, the timestamp's '# ' prefix is optional, and extra columns
    are ignored. A header missing a required column raises ``ValueError``; malformed lines do not.
    """
    layouts_df = materialise(_read_column_positions(spark, pattern), "layouts")
    invalid_layout, num_columns = layouts_df.selectExpr(
        "min(struct(path, places)) FILTER (WHERE array_min(places) < 0)",
        "coalesce(max(array_max(places)), 0) + 1",
    ).first()
    if invalid_layout:
        missing_columns = [
            TITLES[name]
            for name, position in zip(REPORT_COLUMNS, invalid_layout.places)
            if position < 0
        ]
        raise ValueError(
            f"{invalid_layout.path} has no column {' or '.join(map(repr, missing_columns))}"
        )

    lines_df = Lookup(layouts_df, "path").join_to(
        daily_files.read_lines(spark, pattern)
    )
    position_exprs = {name: f"places[{i}]" for i, name in enumerate(REPORT_COLUMNS)}
    fields_df = daily_files.with_cells(lines_df, position_exprs, num_columns).select(
        "file_name", *REPORT_COLUMNS
    )
    return daily_files.typed(fields_df, decimal_comma)


def _read_column_positions(
    spark: SparkSession, pattern: str | Sequence[str]
) -> DataFrame:
    """Return each file's zero-based required column positions as ``places`` (-1 if missing)."""
    headers_df = (
        daily_files.read_lines(spark, pattern, header=False)
        .filter("in_first_split")
        .withColumn("serial", monotonically_increasing_id())
        .groupBy("path")
        .agg(expr("lower(min_by(line, serial)) AS line"))
    )
    header_names_sql = f"transform({daily_files.split('line')}, title -> regexp_replace(title, '^# ', ''))"
    required_headers = (
        TITLES[name].removeprefix("# ").lower() for name in REPORT_COLUMNS
    )
    positions_sql = ", ".join(
        f"int(array_position(titles, '{header}')) - 1" for header in required_headers
    )
    return headers_df.selectExpr("path", f"{header_names_sql} AS titles").selectExpr(
        "path", f"{FILE_NAME} AS file_name", f"array({positions_sql}) AS places"
    )
