"""Versioned Parquet tables with atomic, crash-safe updates at partition level.

Spark writes each change to a new directory under ``data/``. A numbered manifest under
``versions/`` then lists the directories that make up the table, so commits are atomic for readers
and unchanged partitions are shared between versions. A long-running job deletes the directories it
wrote once no retained version references them; it never deletes those of another run. Each table
supports a single writer at a time.
"""

import json
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, expr, lit
from pyspark.sql.types import StructType

from keelgap.functions import clock
from keelgap.storage.files import Folder, ManagedFolder
from keelgap.storage.workspace import materialise, create_local_table

# Sentinel partition for null partition values and for unpartitioned tables.
NO_PARTITION = -(1 << 62)

# A partition is compacted once it spans this many directories.
MAX_PIECES = 32

# Number of most recent versions that are guaranteed to stay readable.
RETAINED_VERSIONS = 4

# Session config key for the bucket count of tables with one row per vessel.
VESSEL_BUCKETS_SETTING = "spark.keelgap.vesselBuckets"
_VESSEL_BUCKETS = 8


@dataclass(frozen=True)
class Version:
    """A table snapshot. ``notes`` holds writer metadata committed together with the data."""

    number: int = 0
    schema: dict | None = None
    folders: dict[int, list[str]] = field(default_factory=dict)
    changed_in: dict[int, int] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    split_by: str | None = None

    def changed_since(self, number: int) -> set[int]:
        """Return the partitions appended to, rewritten or emptied after version ``number``."""
        return {part for part, changed in self.changed_in.items() if changed > number}


class VersionedTable:
    """A table at ``path``, optionally partitioned by the integer expression ``partition``.

    In a partitioned table, the rows in each file are sorted by the ``order`` columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: Column | None = None,
        order: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._is_split = partition is not None
        self._partition = coalesce(lit(partition), lit(NO_PARTITION))
        self._order = order
        self._versions = Folder(spark, f"{self.path}/versions")
        self._written: dict[str, ManagedFolder] = {}
        self._superseded_in: dict[str, int] = {}

    def version(self, number: int | None = None) -> Version:
        """Load the given version, or the latest by default (version 0 before the first write)."""
        number = self._latest_number() if number is None else number
        if number == 0:
            return Version()
        manifest = json.loads(self._versions.read_text(_file_name(number)))
        for name in ("folders", "changed_in"):
            manifest[name] = {
                int(part): value for part, value in manifest[name].items()
            }
        return Version(**manifest)

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return self._versions.has(_file_name(1))

    def read(
        self, partitions: Iterable[int] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read a snapshot of some or all partitions; it stays valid for the next few commits."""
        version = version or self.version()
        if version.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        schema = StructType.fromJson(version.schema)
        parts = sorted(version.folders if partitions is None else set(partitions))
        paths = [
            f"{self.path}/{path}"
            for part in parts
            for path in version.folders.get(part, ())
        ]
        if not paths:
            return create_local_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def changes_since(self, number: int) -> DataFrame | None:
        """Return distinct rows inserted or deleted since a version, or None if it isn't retained."""
        current = self.version()
        if number < 1 or current.number - number >= RETAINED_VERSIONS:
            return None
        parts = current.changed_since(number)
        return _symmetric_difference(
            self.read(parts, self.version(number)), self.read(parts, current)
        )

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values of the rows in ``df``."""
        return {part for (part,) in df.select(self._partition).distinct().collect()}

    def append(self, df: DataFrame, **notes: object) -> None:
        """Append rows, then compact any partitions fragmented by repeated appends."""
        self._commit(df, (), notes)
        folders = self.version().folders
        fragmented = {
            part for part, paths in folders.items() if len(paths) >= MAX_PIECES
        }
        if fragmented and self._is_split:
            self._commit(self.read(fragmented), fragmented, {})

    def replace(
        self, df: DataFrame, partitions: Collection[int] | None = None, **notes: object
    ) -> None:
        """Overwrite the whole table, or only the given partitions with their rows from ``df``."""
        if partitions is None:
            self._commit(df, self.version().folders, notes)
        else:
            self._commit(
                df.filter(self._partition.isin(sorted(partitions))), partitions, notes
            )

    def merge(
        self, df: DataFrame, combine: Callable[[DataFrame], DataFrame], **notes: object
    ) -> None:
        """Upsert ``df`` by rewriting the affected partitions as ``combine(existing + df)``."""
        if not self.exists():
            self.append(combine(df), **notes)
            return
        df = materialise(df, "upserts", self.spark)
        affected = self.partitions_of(df)
        self._commit(combine(self.read(affected).unionByName(df)), affected, notes)

    def sync(
        self, df: DataFrame, scope: DataFrame | None = None, **notes: object
    ) -> None:
        """Insert, update and delete so the table matches ``df``, whose rows must be distinct.

        If ``scope``, a DataFrame of key columns, is given, rows with other keys are left unchanged.
        Only partitions that contain differences are rewritten.
        """
        if not self.exists():
            self.append(df, **notes)
            return
        df = materialise(df, "wanted", self.spark)
        existing = (
            self.read()
            if scope is None
            else self.read().join(scope, scope.columns, "semi")
        )
        affected = self.partitions_of(_symmetric_difference(existing, df))
        if scope is not None:
            df = df.unionByName(self.read(affected).join(scope, scope.columns, "anti"))
        self.replace(df, affected, **notes)

    def _commit(self, df: DataFrame, dropped: Collection[int], notes: dict) -> None:
        current = self.version()
        partition_expr = str(self._partition)
        folders = {
            part: paths
            for part, paths in current.folders.items()
            if part not in dropped
        }
        if folders and current.split_by not in (None, partition_expr):
            raise ValueError(f"{self.path} is split otherwise: {current.split_by}")
        written = self._write(df)
        for part, path in written.items():
            folders[part] = [*folders.get(part, ()), path]
        number = current.number + 1
        changed_in = current.changed_in | dict.fromkeys([*dropped, *written], number)
        schema = df.schema.jsonValue()
        version = Version(
            number, schema, folders, changed_in, current.notes | notes, partition_expr
        )
        self._versions.publish_text(_file_name(number), json.dumps(asdict(version)))

        superseded = {
            path for part in dropped for path in current.folders.get(part, ())
        }
        self._superseded_in |= dict.fromkeys(superseded & self._written.keys(), number)
        self._expire(oldest_kept=number - RETAINED_VERSIONS + 1)

    def _write(self, df: DataFrame) -> dict[int, str]:
        folder = ManagedFolder(self.spark, f"{self.path}/data", "rows")
        if self._is_split:
            # Rebalancing gives well-sized files: it merges small partitions and splits large ones.
            balanced = df.withColumn("part", self._partition).hint("rebalance", "part")
            ordered = balanced.sortWithinPartitions("part", *self._order)
            ordered.write.partitionBy("part").parquet(folder.path, compression="zstd")
            names = [name for name in folder.names() if name.startswith("part=")]
            written = {
                int(n.removeprefix("part=")): f"data/{folder.name}/{n}" for n in names
            }
        else:
            df.write.parquet(folder.path)
            written = {NO_PARTITION: f"data/{folder.name}"}
        if not written:
            folder.remove()
        self._written |= dict.fromkeys(written.values(), folder)
        return written

    def _expire(self, oldest_kept: int) -> None:
        """Delete data this instance wrote that no version from ``oldest_kept`` on references."""
        for path in [
            path for path, since in self._superseded_in.items() if since <= oldest_kept
        ]:
            del self._superseded_in[path]
            folder = self._written.pop(path)
            is_shared = folder in self._written.values()
            folder.remove(path.rpartition("/")[2] if is_shared else None)

    def _latest_number(self) -> int:
        """Find the latest version by exponential search; version numbers are contiguous."""
        latest, stride = 0, 1
        while stride:
            if self._versions.has(_file_name(latest + stride)):
                latest, stride = latest + stride, stride * 2
            else:
                stride //= 2
        return latest


def _symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    counts = (
        left.unionByName(right).groupBy(left.columns).agg(count("*").alias("_sides"))
    )
    return counts.filter("_sides = 1").drop("_sides")


def _file_name(number: int) -> str:
    return f"{number:09d}.json"


def by_day(ts: str = "ts") -> Column:
    """Return an expression that partitions by UTC day."""
    return clock.period_index(ts, clock.DAY)


def week_partition(ts: str) -> Column:
    """Return an expression that partitions by week, for tables far smaller than the fixes."""
    return clock.period_index(ts, clock.WEEK)


def vessel_partition(spark: SparkSession) -> Column:
    """Return the MMSI hash bucket; with more buckets, a small batch rewrites less data."""
    buckets = int(spark.conf.get(VESSEL_BUCKETS_SETTING, str(_VESSEL_BUCKETS)))
    return expr(f"pmod(xxhash64(mmsi), {buckets})")


def publish(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = VersionedTable(df.sparkSession, path)
    table.replace(df)
    return table.read()
