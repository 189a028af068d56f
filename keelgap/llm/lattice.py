"""Word segmentation in Spark SQL: join substrings to the piece vocabulary, then run Viterbi.

The Viterbi pass processes a word's edges by end position and then by length, keeping the best path
to each position. An edge replaces the current best path to its end if the model prefers it:

* A unigram model prefers the higher total score.
* A BPE model prefers an edge if merging would produce it: its right half must be the last piece of
  that best path, and its left half must still be available when the merge applies, as determined
  by the last piece of the best path to the split point. The result is therefore identical to
  applying the merges pair by pair.
"""

import math

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, monotonically_increasing_id

from keelgap.llm.pieces import MergeRule, PieceModel

# Approximate limit on words per task, so that a task can sort its edges without spilling.
_WORDS_PER_TASK = 12_000
_MIN_WORDS_PER_TASK = 1000

# best[n] is the last edge of the best path over n characters.
_VITERBI_SQL = """
    aggregate(
        edges,
        array({start}),
        (best, edge) -> if(
            edge.length = 1 OR {is_preferred},
            concat(slice(best, 1, edge.stop), array({kept})),
            best),
        best -> {finish})
"""
_PATH_SCORE_SQL = "best[edge.stop - edge.length].total + edge.score"
_UNIGRAM_RULE = {
    "start": "named_struct('length', 0, 'id', int(NULL), 'total', 0D)",
    "is_preferred": f"{_PATH_SCORE_SQL} >= best[edge.stop].total",
    "kept": f"named_struct('length', edge.length, 'id', edge.id, 'total', {_PATH_SCORE_SQL})",
}
_BPE_RULE = {
    "start": "edges[0]",
    "is_preferred": """edge.right = best[edge.stop].length
        AND best[edge.stop - edge.right].place >= edge.first_place
        AND best[edge.stop - edge.right].place <= edge.last_place""",
    "kept": "edge",
}

_BACKTRACK_SQL = """
    aggregate(
        sequence(size(best) - 1, 1),
        named_struct('stop', size(best) - 1, 'ids', CAST(array() AS ARRAY<INT>)),
        (path, n) -> if(n != path.stop, path, named_struct(
            'stop', n - best[n].length,
            'ids', concat(if(best[n].id IS NULL, {unknown}, array(best[n].id)), path.ids))),
        path -> path.ids)
"""
_BYTE_FALLBACK_SQL = """
    transform(regexp_extract_all(hex(substr(row.word, n, 1)), '..', 0),
              digits -> {first_byte_id} + CAST(conv(digits, 16, 10) AS INT))
"""


def segment_words(
    words: DataFrame, model: PieceModel, partition_key: str, n_words: int
) -> DataFrame:
    """Add an ``ids`` column with the piece ids of each non-empty, normalised ``word``.

    ``n_words`` is the approximate row count. Rows are shuffled once, by ``partition_key``, and
    stay partitioned by it. Edges are never shuffled.
    """
    spark = words.sparkSession
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_words // _MIN_WORDS_PER_TASK
    )
    n_partitions = max(1, parallelism, math.ceil(n_words / _WORDS_PER_TASK))
    # Using an increasing id as the first grouping key means the groupBy input is already sorted.
    numbered = words.repartition(n_partitions, partition_key).withColumn(
        "number", monotonically_increasing_id()
    )

    max_piece_length = pc.max(pc.utf8_length(model.table["piece"])).as_py()
    substrings = (
        numbered.withColumn("stop", expr("explode(sequence(1, length(word)))"))
        .withColumn(
            "length", expr(f"explode(sequence(1, least(stop, {max_piece_length})))")
        )
        .withColumn("piece", expr("substr(word, stop - length + 1, length)"))
    )
    rule_columns = MergeRule._fields if model.is_bpe else ["score"]
    edges = (
        substrings.join(broadcast(spark.createDataFrame(model.table)), "piece", "left")
        .filter("id IS NOT NULL OR length = 1")
        .fillna(model.unknown_score, ["score"])
        .selectExpr(
            "number",
            partition_key,
            f"struct(stop, length, id, {', '.join(rule_columns)}) AS edge",
            f"if(stop = 1, struct({', '.join(words.columns)}), NULL) AS row",
        )
    )
    lattices = edges.groupBy("number", partition_key).agg(
        expr("sort_array(collect_list(edge)) AS edges"),
        expr("collect_list(row)[0] AS row"),
    )
    return lattices.selectExpr("row.*", f"{_build_viterbi_sql(model)} AS ids")


def _build_viterbi_sql(model: PieceModel) -> str:
    if model.first_byte_id is None:
        unknown_sql = f"array({model.unknown_id})"
    else:
        unknown_sql = _BYTE_FALLBACK_SQL.format(first_byte_id=model.first_byte_id)
    rule = _BPE_RULE if model.is_bpe else _UNIGRAM_RULE
    return _VITERBI_SQL.format(
        **rule, finish=_BACKTRACK_SQL.format(unknown=unknown_sql)
    )
