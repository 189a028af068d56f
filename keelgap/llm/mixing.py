"""Mix sources to target weights using capped water-filling.

A word budget is allocated across sources by weight. A source that would exceed ``max_epochs`` is
capped, and the excess is redistributed by weight until no source exceeds its cap. Each document
is then repeated once per full epoch of its source. The remaining fractional epoch samples
documents in a seeded random order, stopping as close to the target as possible.

Only DataFrame operations are used. Neither documents nor sources are collected to the driver, and
no source is sorted in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, least, lit, when

from keelgap.llm import documents
from keelgap.llm.documents import DOC_ID_EXPRESSION, TEXT_EXPRESSION, WORD_PATTERN
from keelgap.operators.lookups import skew_aware_left_join
from keelgap.operators.ranking import with_global_row_number
from keelgap.storage.workspace import materialise

# Wrap the source in a struct to make the join key null-safe.
_SOURCE_KEY_EXPRESSION = "named_struct('source', CAST(source AS STRING)) AS pool"

# Sampling hashes have 62 bits; the top 16 identify the bucket.
_BUCKET_WIDTH = 2**46


@dataclass(frozen=True)
class MixConfig:
    """Sampling settings. ``budget`` is a multiple of the corpus's total word count."""

    budget: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``weight_cycle`` in code point order, nulls last."""
    sources = docs.selectExpr("CAST(source AS STRING) AS source").distinct()
    sort_keys = [expr("CAST(source IS NULL AS INT)"), expr("coalesce(source, '')")]
    weights = lit([float(weight) for weight in weight_cycle])
    weight_index = expr(f"CAST((nth - 1) % {len(weight_cycle)} AS INT)")
    return with_global_row_number(sources, sort_keys, "nth").select(
        "source", weights[weight_index].alias("weight")
    )


def allocate_copies(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how many copies of each row the mixed corpus should contain.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and ``source``.
    Sizes are word counts, zero for a null text. ``weights`` maps ``source`` to ``weight``. Null is
    treated as a separate source, and sources with no words or no positive weight get no copies.
    Each source's sampled word count is within half a document of its target; duplicate rows are
    sampled together and count as one document for this bound. If the caps sum to less than the
    budget, every source stops at its cap.
    """
    sizes = _compute_document_sizes(docs, config)
    return _with_copy_counts(
        sizes, _build_sampling_plan(sizes, weights, config)
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "pool.source",
    )


def mix_corpus(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Repeat each row by its :func:`allocate_copies` count, preserving all columns."""
    plan = _build_sampling_plan(_compute_document_sizes(docs, config), weights, config)
    keyed_docs = docs.selectExpr(
        "struct(*) AS row", _SOURCE_KEY_EXPRESSION, _sampling_hash_sql(config)
    )
    docs_with_copies = _with_copy_counts(keyed_docs, plan).select("row", "copies")
    return documents.repeat(docs_with_copies, "copies", "nth").select("row.*")


def _sampling_hash_sql(config: MixConfig) -> str:
    hash_sql = f"xxhash64({config.seed}L, CAST(doc_id AS BIGINT), {TEXT_EXPRESSION})"
    return f"shiftrightunsigned({hash_sql}, 2) AS draw"


def _compute_document_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    size_sql = (
        f"CAST(regexp_count({TEXT_EXPRESSION}, r'{WORD_PATTERN}') AS BIGINT) AS size"
    )
    return materialise(
        docs.selectExpr(
            DOC_ID_EXPRESSION,
            _SOURCE_KEY_EXPRESSION,
            _sampling_hash_sql(config),
            size_sql,
        ),
        "sizes",
    )


def _build_sampling_plan(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's target, full epochs (``whole``) and hash cutoff for an extra copy."""
    source_totals = sizes.groupBy("pool").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_rows")
    )
    source_weights = weights.groupBy(expr(_SOURCE_KEY_EXPRESSION)).agg(
        expr("CAST(sum(weight) AS DOUBLE) AS weight")
    )
    sources = source_totals.join(source_weights, "pool", "left").withColumns(
        {
            "weight": expr("greatest(nanvl(weight, 0D), 0D)"),
            "cap": col("source_size") * float(config.max_epochs),
        }
    )
    sources = materialise(sources, "sources")
    level = _solve_water_filling(sources, config.budget)
    targets = (
        sources.withColumn("target", least("cap", col("weight") * level))
        .withColumn(
            "whole", expr("coalesce(floor(try_divide(target, source_size)), 0L)")
        )
        .withColumn("wanted", expr("target - whole * source_size"))
    )
    plan = targets.join(
        _find_sampling_cutoffs(sizes, targets.select("pool", "wanted")), "pool", "left"
    )
    return materialise(plan.drop("weight", "cap", "wanted"), "mix-plan")


def _solve_water_filling(sources: DataFrame, budget: float) -> float:
    """Return the water level: the words allocated per unit of weight to uncapped sources."""
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = (col("weight") > 0) & (col("cap") <= col("weight") * level)
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, col("cap")).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return level
        level = max(level, (budget * total_words - capped_words) / uncapped_weight)
        prev_n_capped = n_capped


def _find_sampling_cutoffs(sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find the hash bucket where each source reaches ``wanted`` words, then the cutoff in it."""
    bucketed = sizes.withColumn("bucket", expr(f"draw div {_BUCKET_WIDTH}"))
    bucket_totals = bucketed.groupBy("pool", "bucket").agg(F.sum("size").alias("words"))
    preceding_words = F.sum("words").over(
        Window.partitionBy("pool").orderBy("bucket")
    ) - col("words")
    cutoff_buckets = (
        bucket_totals.withColumn("before", preceding_words)
        .join(remainders, "pool")
        .filter("before < wanted AND wanted <= before + words")
        .selectExpr("pool", "bucket", "wanted - before AS wanted")
    )
    hash_totals = (
        bucketed.groupBy("pool", "bucket", "draw")
        .agg(F.sum("size").alias("words"))
        .join(cutoff_buckets, ["pool", "bucket"])
    )
    cumulative_words = F.sum("words").over(
        Window.partitionBy("pool", "bucket").orderBy("draw")
    )
    first_excluded_sql = "min(draw) FILTER (WHERE reached - words / 2 > wanted)"
    return (
        hash_totals.withColumn("reached", cumulative_words)
        .groupBy("pool", "bucket")
        .agg(
            expr(
                f"coalesce({first_excluded_sql}, (bucket + 1) * {_BUCKET_WIDTH}) AS cutoff"
            )
        )
        .drop("bucket")
    )


def _with_copy_counts(df: DataFrame, plan: DataFrame) -> DataFrame:
    joined = skew_aware_left_join(df, plan, ["pool"], "n_rows")
    return joined.withColumn("copies", expr("whole + if(draw < cutoff, 1, 0)"))
