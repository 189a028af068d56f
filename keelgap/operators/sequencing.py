"""Ordered, per-key window operations that stay parallel under data skew.

``Window.partitionBy("mmsi")`` sends a vessel's whole history through one task. A
:class:`Sequencer` instead samples its input once, like a range partitioner, and splits each
skewed key into *slices* of consecutive rows. Windows run per slice. Each slice needs only one
aggregated row from its neighbours, which is broadcast back, so results are exact and the rows
keep their partitioning and sort order for the next window. Rows of split keys are materialised
once, and all boundary aggregates are computed from that copy without rescanning the source.

Split points use the full sort key, so even a burst of reports in one second is distributed.
Sampling only chooses the split points: any set of split points gives the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    from_json,
    get,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)

from keelgap.operators.lookups import repartition_if_needed, estimate_task_count
from keelgap.storage.workspace import estimated_bytes, materialise

# Session config that overrides the rows per slice, otherwise derived from the input size.
SLICE_ROWS_SETTING = "spark.keelgap.sliceRows"

# Bounds the data collected (the split points) and broadcast (one row per slice).
MAX_SPLIT_POINTS = 1 << 15

# One task processes a series of this size in a second or two, which is cheaper than splitting it.
_MAX_UNSPLIT_ROWS = 500_000
_MAX_UNSPLIT_BYTES = 10 << 20
_MIN_SLICE_ROWS = 100_000
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 32

# A burst is at least one slice's worth of rows, across all keys, in a time bucket of this length.
_BURST_SECONDS = 300


class _Direction(NamedTuple):
    """A direction's column prefix, lag/lead function and aggregate for the adjacent boundary row."""

    prefix: str
    shift: Callable[..., Column]
    facing: Callable[[Column, Column], Column]


_PREV = _Direction("prev", lag, max_by)
_NEXT = _Direction("next", lead, min_by)


@dataclass(frozen=True, eq=False)
class SplitPoints:
    """Range boundaries that split skewed series into slices.

    ``applies`` is true for rows of a split key, ``place`` is a struct of a row's key and order
    columns, and ``places`` is the sorted array of ``count`` inclusive slice upper bounds.
    """

    applies: Column
    place: Column
    places: Column
    count: int

    def with_slice(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's 1-based slice number using a binary search over the split points."""

        def advance(offset: Column, stride: Column) -> Column:
            is_after_split = get(self.places, offset + stride - 1) < col("_place")
            return when(is_after_split, offset + stride).otherwise(offset)

        strides = lit([1 << bit for bit in reversed(range(self.count.bit_length()))])
        slice_number = aggregate(strides, lit(0), advance) + 1
        return (
            df.withColumn("_place", self.place)
            .withColumn(output_col, slice_number)
            .drop("_place")
        )


@dataclass(frozen=True)
class Sequencer:
    """Lag/lead, running aggregates and row numbers, partitioned by ``keys`` and sorted by ``order``.

    ``order`` must have no ties within a key. A sequencer measured on a table is also valid for
    any subset of that table. Results may include the helper column :attr:`slice_column`; keeping
    it between calls avoids a shuffle. For rows ordered by ``ts``, ``has_bursts`` indicates
    whether any time bucket has too many rows for one task. ``tasks`` is the required task count,
    set only for large inputs.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: SplitPoints | None = None
    has_bursts: bool = False
    tasks: int | None = None

    @classmethod
    def measure(cls, df: DataFrame, key: str | None, order: Sequence[str]) -> Sequencer:
        """Detect keys with too many rows for one task. Without a key, all rows form one series."""
        unsplit = cls((key,) if key else (), tuple(order))
        configured_rows = df.sparkSession.conf.get(SLICE_ROWS_SETTING, None)
        if not configured_rows and estimated_bytes(df) <= _MAX_UNSPLIT_BYTES:
            return unsplit
        row_count = df.count()
        tasks = estimate_task_count(df.sparkSession, row_count)
        slice_rows, max_unsplit_rows = _compute_slice_limits(
            df.sparkSession, row_count, tasks
        )
        if row_count <= max_unsplit_rows:
            return unsplit
        return _with_split_points(
            df, replace(unsplit, tasks=tasks), slice_rows, max_unsplit_rows
        )

    def within(self, *keys: str) -> Sequencer:
        """Return a sequencer with the same split points, additionally partitioned by ``keys``."""
        return replace(self, keys=(*self.keys, *keys))

    @property
    def slice_column(self) -> str:
        """The name of the helper column that holds each row's slice number."""
        return "_".join(("_slice_by", *self.order))

    @property
    def partition(self) -> tuple[str, ...]:
        """The columns that identify a slice. Grouping by a superset of them needs no shuffle."""
        return (*self.keys, self.slice_column) if self.cuts else self.keys

    def sliced(self, df: DataFrame) -> DataFrame:
        """Ensure ``df`` has all :attr:`partition` columns. Unsplit keys are assigned slice 0."""
        if self.cuts is None or self.slice_column in df.columns:
            return df
        split_rows = self.cuts.with_slice(
            df.filter(self.cuts.applies), self.slice_column
        )
        if not self.keys:
            return split_rows
        unsplit_rows = df.filter(~self.cuts.applies | isnull(self.keys[0]))
        return unsplit_rows.withColumn(self.slice_column, lit(0)).union(
            materialise(split_rows, "cut-series")
        )

    def spread(self, df: DataFrame) -> DataFrame:
        """Apply :meth:`sliced` and repartition across :attr:`tasks`, avoiding a redundant shuffle."""
        return repartition_if_needed(self.sliced(df), self.tasks, *self.partition)

    def cut_rows(self, sliced_df: DataFrame) -> DataFrame:
        """Return the rows of split keys. Spark reads only their materialised copy."""
        return sliced_df.filter(col(self.slice_column) > 0)

    def with_neighbours(
        self, df: DataFrame, previous: Sequence[str] = (), following: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``prev_<column>`` and ``next_<column>``; null at the ends of a series."""
        df = self.sliced(df)
        window = self._in_slice()
        directions = {
            direction: names
            for direction, names in ((_PREV, previous), (_NEXT, following))
            if names
        }
        shifted_cols = {
            f"{direction.prefix}_{name}": direction.shift(name).over(window)
            for direction, names in directions.items()
            for name in names
        }
        if self.cuts is None:
            return df.withColumns(shifted_cols)

        # A row at a slice boundary takes its values from the nearest row of the adjacent slice.
        boundary_flags = {}
        boundary_aggs = []
        adjacent_cols = {}
        corrected_cols = {}
        for direction, names in directions.items():
            flag_col = f"_no_{direction.prefix}"
            adjacent_col = f"_{direction.prefix}_slice"
            boundary_flags[flag_col] = direction.shift(lit(False), 1, True).over(window)
            boundary_aggs.append(
                direction.facing(struct(*names), struct(*self.order)).alias(
                    adjacent_col
                )
            )
            adjacent_cols[adjacent_col] = direction.shift(adjacent_col).over(
                self._across_slices()
            )
            for name in names:
                column = f"{direction.prefix}_{name}"
                corrected_cols[column] = expr(
                    f"if({flag_col}, {adjacent_col}.{name}, {column})"
                )
        boundary_values = self._per_slice(df, *boundary_aggs).withColumns(adjacent_cols)
        joined = self._join_seams(
            df.withColumns(shifted_cols | boundary_flags), boundary_values
        )
        return joined.withColumns(corrected_cols).drop(*boundary_flags, *adjacent_cols)

    def with_running_max(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        include_current: bool = True,
    ) -> DataFrame:
        """Add the running maximum of ``value`` within each series, ignoring nulls."""
        df = self.sliced(df)
        running_window = self._in_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow if include_current else -1
        )
        with_local_max = df.withColumn(output_col, F.max(value).over(running_window))
        if self.cuts is None:
            return with_local_max
        preceding_max = self._per_slice(df, F.max(value).alias("_max")).select(
            *self.partition, F.max("_max").over(self.earlier_slices()).alias("_max")
        )
        joined = self._join_seams(with_local_max, preceding_max)
        return joined.withColumn(output_col, greatest(output_col, "_max")).drop("_max")

    def with_row_number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based bigint row number within each series."""
        df = self.sliced(df)
        numbered = df.withColumn(
            output_col, row_number().over(self._in_slice()).cast("bigint")
        )
        if self.cuts is None:
            return numbered
        offsets = self._per_slice(df, F.count("*").alias("_rows")).select(
            *self.partition, F.sum("_rows").over(self.earlier_slices()).alias("_rows")
        )
        joined = self._join_seams(numbered, offsets)
        return joined.withColumn(
            output_col, expr(f"{output_col} + coalesce(_rows, 0)")
        ).drop("_rows")

    def earlier_slices(self) -> WindowSpec:
        """Return a window over the preceding slices of a series, given one row per slice."""
        return self._across_slices().rowsBetween(Window.unboundedPreceding, -1)

    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.partition).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(self.slice_column)

    def _per_slice(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        return self.cut_rows(df).groupBy(*self.partition).agg(*aggregates)

    def _join_seams(self, df: DataFrame, boundary_values: DataFrame) -> DataFrame:
        # The measured key has at most about 2 * MAX_SPLIT_POINTS slices. Extra keys multiply that
        # by an unknown factor, so Spark then chooses the join strategy from the observed size.
        can_broadcast = len(self.keys) <= 1
        boundary_values = materialise(boundary_values, "seams")
        return df.join(
            broadcast(boundary_values) if can_broadcast else boundary_values,
            list(self.partition),
            "left",
        )


def track_order(fixes: DataFrame) -> Sequencer:
    """Build a sequencer that orders each vessel's fixes by time, breaking ties by ``fix_id``."""
    return Sequencer.measure(fixes, "mmsi", ("ts", "fix_id"))


def arrival_order(fixes: DataFrame) -> Sequencer:
    """Build a sequencer that orders each vessel's fixes by arrival."""
    return Sequencer.measure(fixes, "mmsi", ("fix_id",))


def _compute_slice_limits(
    spark: SparkSession, row_count: int, tasks: int | None
) -> tuple[int, int]:
    """Return the target rows per slice and the maximum rows of an unsplit series."""
    lower_bound = row_count // MAX_SPLIT_POINTS + 1
    configured_rows = spark.conf.get(SLICE_ROWS_SETTING, None)
    if configured_rows:
        slice_rows = max(int(configured_rows), lower_bound)
        return slice_rows, slice_rows
    # Slices are a fraction of a shuffle partition, so that hash partitioning stays balanced.
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), tasks or 0
    )
    target_rows = row_count // (num_partitions * _SLICES_PER_PARTITION)
    slice_rows = max(target_rows, _MIN_SLICE_ROWS, lower_bound)
    return slice_rows, max(slice_rows, _MAX_UNSPLIT_ROWS)


def _with_split_points(
    df: DataFrame, unsplit: Sequencer, slice_rows: int, max_unsplit_rows: int
) -> Sequencer:
    """Split keys larger than ``max_unsplit_rows`` about every ``slice_rows``, and detect bursts.

    The sample is limited to about a million rows, regardless of input size.
    """
    keys, order = unsplit.keys, unsplit.order
    samples_per_slice = min(_SAMPLES_PER_SLICE, slice_rows)
    fraction = samples_per_slice / slice_rows
    sample = df.select(*keys, *order).sample(fraction, seed=1)
    for key in keys:
        sample = sample.filter(f"{key} IS NOT NULL")
    sort_key = struct(*keys, *order)
    key_window = Window.partitionBy(*keys)
    ordered_window = key_window.orderBy(*order)
    time_bucket = expr(f"unix_seconds(ts) div {_BURST_SECONDS}")
    rows_in_bucket = (
        F.count("*").over(Window.partitionBy(time_bucket))
        if order[0] == "ts"
        else lit(0)
    )
    is_split_point = expr(
        f"_nth % {samples_per_slice} = 0 AND _of > {int(max_unsplit_rows * fraction)}"
    )
    stats = (
        sample.withColumn("_at_once", rows_in_bucket)
        .withColumn("_nth", row_number().over(ordered_window))
        .withColumn("_of", F.count("*").over(key_window))
        .agg(
            count_if(is_split_point).alias("n_cuts"),
            expr(f"count_if(_at_once >= {samples_per_slice}) > 0 AS bursts"),
            to_json(
                collect_list(when(is_split_point, sort_key)), {"timeZone": "UTC"}
            ).alias("places"),
            *(
                collect_set(when(is_split_point, col(key))).alias("cut_keys")
                for key in keys
            ),
        )
        .first()
    )
    if stats.n_cuts == 0:
        return replace(unsplit, has_bursts=stats.bursts)
    schema = f"array<{sample.schema.simpleString()}>"
    split_points = sort_array(from_json(lit(stats.places), schema))
    is_split_key = col(keys[0]).isin(sorted(stats.cut_keys)) if keys else lit(True)
    return replace(
        unsplit,
        cuts=SplitPoints(is_split_key, sort_key, split_points, stats.n_cuts),
        has_bursts=stats.bursts,
    )
