"""Skew-aware joins for data where one key, such as a busy vessel, has a large share of the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, expr, struct

from keelgap.storage.workspace import estimated_bytes, materialise

# Session config for the maximum number of narrow rows (a few numeric columns) to broadcast.
BROADCAST_ROWS_SETTING = "spark.keelgap.broadcastRows"
_BROADCAST_ROWS = 1_000_000

# Session config for the number of fixes a task sorts and searches; each needs about 1 KB.
TASK_ROWS_SETTING = "spark.keelgap.taskRows"
_TASK_ROWS = 250_000

# A hot key has more than 1 / MAX_HOT_KEYS of all rows, which bounds the number of hot keys.
MAX_HOT_KEYS = 50_000
_MIN_HOT_KEY_ROWS = 64

# A key gets one extra salt bucket per _ROWS_PER_SALT rows, as estimated from a sample.
_ROWS_PER_SALT = 2000
_SAMPLES_PER_SALT = 20
_SALTS = 64


def can_broadcast(df: DataFrame, max_rows: int) -> bool:
    """Return whether a narrow table with at most ``max_rows`` rows is small enough to broadcast."""
    return max_rows <= int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(_BROADCAST_ROWS))
    )


def broadcast_if_small(df: DataFrame, row_weight: str = "1") -> DataFrame:
    """Broadcast a materialised table if it is small, counting each row as ``row_weight`` narrow rows."""
    total_weight = df.selectExpr(f"coalesce(sum({row_weight}), 0)").first()[0]
    return broadcast(df) if can_broadcast(df, total_weight) else df


def skew_aware_left_join(
    df: DataFrame, key_stats: DataFrame, keys: Sequence[str], count_expr: str
) -> DataFrame:
    """Left-join materialised ``key_stats``, where ``count_expr`` is each key's row count in ``df``.

    A small table is broadcast in full. Otherwise only the hot keys are broadcast, and their rows
    are salted for the shuffle. This limits a task's rows for any one key to one input split, or
    to 1 / ``MAX_HOT_KEYS`` of all rows.
    """
    n_keys, total_rows = key_stats.selectExpr(
        "count(*)", f"coalesce(sum({count_expr}), 0)"
    ).first()
    value_columns = [name for name in key_stats.columns if name not in keys]
    if can_broadcast(key_stats, n_keys * len(value_columns)):
        return df.join(broadcast(key_stats), list(keys), "left").select(
            *df.columns, *value_columns
        )
    is_hot = expr(count_expr) > max(total_rows / MAX_HOT_KEYS, _MIN_HOT_KEY_ROWS)
    hot_stats = key_stats.filter(is_hot).select(
        *keys, struct(*value_columns).alias("_hot")
    )
    # This salt is always -1, but Spark would optimise a literal out of the join keys.
    cold_stats = key_stats.filter(~is_hot).select(
        *keys,
        expr(f"int(least({count_expr}, -1)) AS _salt"),
        struct(*value_columns).alias("_cold"),
    )
    salted_df = df.join(broadcast(hot_stats), list(keys), "left").withColumn(
        "_salt", expr("if(_hot IS NULL, -1, spark_partition_id())")
    )
    return salted_df.join(cold_stats, [*keys, "_salt"], "left").selectExpr(
        *df.columns,
        *(f"coalesce(_hot.{name}, _cold.{name}) AS {name}" for name in value_columns),
    )


def estimate_task_count(spark: SparkSession, n_rows: int) -> int | None:
    """Return a task count that bounds per-task memory for ``n_rows`` fixes; None for small inputs."""
    min_tasks = math.ceil(
        n_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(_TASK_ROWS)))
    )
    return (
        max(min_tasks, spark.sparkContext.defaultParallelism) if min_tasks > 2 else None
    )


def repartition_if_needed(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into ``tasks`` partitions, or return ``df`` as is if ``tasks`` is unset."""
    return df.repartition(tasks, *keys) if tasks else df


def repartition_without_coalescing(
    df: DataFrame, *keys: str, tasks: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` without AQE coalescing small partitions, for compute-heavy rows."""
    num_partitions = tasks or int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return df.repartition(num_partitions, *keys)


class Lookup:
    """A narrow lookup table, keyed by ``keys``, that is much smaller than the other join side.

    It is broadcast if Spark's size estimate or, failing that, a row count shows it to be small.
    Otherwise it uses a shuffle join that salts hot keys and replicates only their lookup entries
    to each salt bucket.
    """

    def __init__(self, table: DataFrame, *keys: str) -> None:
        self._keys = keys
        self._small = can_broadcast(table, estimated_bytes(table))
        self.rows = table if self._small else materialise(table, "lookup")
        self._small = self._small or can_broadcast(table, self.rows.count())

    def join_to(self, df: DataFrame, how: str = "inner", suffix: str = "") -> DataFrame:
        """Join to ``df`` on the lookup keys, after appending ``suffix`` to every lookup column."""
        lookup_df = self.rows.toDF(*(name + suffix for name in self.rows.columns))
        keys = [key + suffix for key in self._keys]
        if self._small:
            return df.join(broadcast(lookup_df), keys, how)
        salt_source = (
            "hash(fix_id)" if "fix_id" in df.columns else "spark_partition_id()"
        )
        hot_keys = _find_hot_keys(df, keys)
        salted_df = _with_salt(df, keys, hot_keys, f"pmod({salt_source}, _salts)")
        replicated_lookup = _with_salt(
            lookup_df, keys, hot_keys, "explode(sequence(0, _salts - 1))"
        )
        return salted_df.join(
            replicated_lookup.hint("merge"), [*keys, "_salt"], how
        ).drop("_salt")

    def join_to_pairs(self, pairs: DataFrame, how: str = "inner") -> DataFrame:
        """Join once for each side of ``pairs``, using the suffixes ``_a`` and ``_b``."""
        pairs = pairs if self._small else materialise(pairs, "pairs")
        return self.join_to(self.join_to(pairs, how, "_a"), how, "_b")


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate the most frequent keys and their salt bucket counts (``_salts``) from a sample.

    The choice of keys does not affect the join result. It is materialised so that both sides of
    the join and all task retries see the same sample.
    """
    salt_counts = (
        df.select(*(col(key).alias(f"_hot_{key}") for key in keys))
        .sample(_SAMPLES_PER_SALT / _ROWS_PER_SALT, seed=1)
        .groupBy(*(f"_hot_{key}" for key in keys))
        .agg(expr(f"count(*) div {_SAMPLES_PER_SALT} + 1 AS _salts"))
    )
    top_keys = (
        salt_counts.filter("_salts > 1").orderBy(desc("_salts")).limit(MAX_HOT_KEYS)
    )
    hot_keys = top_keys.withColumn("_salts", expr(f"int(least(_salts, {_SALTS}))"))
    return materialise(hot_keys, "hot-keys")


def _with_salt(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame, salt_expr: str
) -> DataFrame:
    """Add ``_salt`` from ``salt_expr``, which can use ``_salts`` (1 for keys not in ``hot_keys``)."""
    join_conditions = [col(key).eqNullSafe(col(f"_hot_{key}")) for key in keys]
    with_salt_counts = df.join(broadcast(hot_keys), join_conditions, "left").fillna(
        1, ["_salts"]
    )
    return with_salt_counts.withColumn("_salt", expr(salt_expr)).drop(*hot_keys.columns)
