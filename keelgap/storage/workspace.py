"""Intermediate results in the shared folder that the cluster names in ``spark.checkpoint.dir``.

They are written tables, so they outlive any executor.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, reduce
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keelgap.storage.files import ManagedFolder

_scratch_path: ContextVar[str | None] = ContextVar("scratch_path", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_root()


@cache
def _local_root() -> str:
    return f"file://{tempfile.mkdtemp(prefix='keelgap-')}"


def _scratch_root(spark: SparkSession) -> str:
    return _scratch_path.get() or shared_root(spark)


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{_scratch_root(spark)}/{label}-{uuid4().hex}"


def materialise(
    rows: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` and read them back, to truncate lineage and give joins accurate sizes."""
    spark = spark or rows.sparkSession
    return _written(rows, new_folder(spark, label), spark)


def materialise_together(*dfs: DataFrame, label: str) -> list[DataFrame]:
    """Materialise several DataFrames in one job, so their shared shuffles run only once."""
    names = [f"result{i}" for i in range(len(dfs))]
    packed = (df.select(struct("*").alias(n)) for df, n in zip(dfs, names, strict=True))
    union = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), packed
    )
    materialised = materialise(union, label)
    return [
        materialised.where(f"{name} IS NOT NULL").select(f"{name}.*") for name in names
    ]


def _written(rows: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class IterationCheckpoint:
    """Checkpoints for an iterative algorithm; each is deleted once the next one is written."""

    def __init__(self, label: str) -> None:
        self._label = label
        self._latest: ManagedFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialise ``rows``, invalidating the DataFrame returned by the previous call."""
        spark = rows.sparkSession
        previous, self._latest = self._latest, ManagedFolder(
            spark, _scratch_root(spark), self._label
        )
        materialised = _written(rows, self._latest.path, spark)
        if previous:
            previous.remove()
        return materialised


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate, based on source file sizes, without running a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new path in the shared directory and delete it recursively on exit."""
    folder = ManagedFolder(spark, shared_root(spark), label)
    try:
        yield folder.path
    finally:
        folder.remove()


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything materialised within the context."""
    with temporary_folder(spark, "scratch") as path:
        token = _scratch_path.set(path)
        try:
            yield
        finally:
            _scratch_path.reset(token)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in executor memory and disk until exit; lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_local_table(
    spark: SparkSession, rows: list[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
