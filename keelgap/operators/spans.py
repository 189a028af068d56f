"""Gap-based sessionisation into time spans such as trips, meetings, visits and stops."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from keelgap.functions import clock
from keelgap.operators.sequencing import Sequencer


def pre_aggregate_spans(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    max_gap_seconds: int,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate rows into time buckets of ``max_gap_seconds``, within which no span can break.

    This reduces even a heavily skewed key to one row per bucket before any sorting.
    """
    return (
        df.groupBy(*keys, clock.period_index(ts_col, max_gap_seconds).alias("_period"))
        .agg(
            expr(f"min({ts_col}) AS start_ts"),
            expr(f"max({ts_col}) AS end_ts"),
            *aggregates,
        )
        .drop("_period")
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    max_gap_seconds: int,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Merge spans of the same key that overlap or are at most ``max_gap_seconds`` apart.

    The input comes from :func:`pre_aggregate_spans` or an earlier merge, so each key has at most
    about one row per ``max_gap_seconds``.
    """
    window = Window.partitionBy(*keys).orderBy("start_ts")
    prev_max_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = clock.seconds_between("_reached", "start_ts") <= max_gap_seconds
    span_start = when(is_continuation, None).otherwise(col("start_ts"))
    return (
        spans.withColumn("_reached", prev_max_end)
        .withColumn("start_ts", F.max(span_start).over(window))
        .groupBy(*keys, "start_ts")
        .agg(expr("max(end_ts) AS end_ts"), *aggregates)
    )


def aggregate_runs(
    fixes: DataFrame, tracks: Sequencer, is_continuation: Column, *aggregates: Column
) -> DataFrame:
    """Aggregate each run of fixes into one row with ``start_ts``, ``end_ts`` and ``n_fixes``.

    A fix starts a new run unless ``is_continuation`` is true. Timestamps must be unique per track.
    """
    run_start = when(is_continuation, None).otherwise(col("ts"))
    return (
        tracks.with_running_max(fixes, "start_ts", run_start)
        .groupBy(*tracks.keys, "start_ts")
        .agg(expr("max(ts) AS end_ts"), expr("count(*) AS n_fixes"), *aggregates)
    )
