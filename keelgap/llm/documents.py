"""Document helpers shared by all operators: word splitting, join keys and row removal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, min_by, to_json

from keelgap.operators.lookups import broadcast_if_small
from keelgap.storage.workspace import materialise

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

TEXT_EXPRESSION = "coalesce(CAST(text AS STRING), '')"
DOC_ID_EXPRESSION = "CAST(doc_id AS BIGINT) AS doc_id"

# A non-null join key that distinguishes different texts with the same doc_id.
KEY = ["doc", "variant"]
KEY_SCHEMA = "doc long, variant int"
KEY_EXPRESSIONS = (
    f"coalesce(CAST(doc_id AS BIGINT), xxhash64({TEXT_EXPRESSION})) AS doc",
    f"hash({TEXT_EXPRESSION}) AS variant",
)

_REPEAT_STEP = 65_536


def select_with_key(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_id``, the ``KEY`` columns, ``text`` (null as empty) and ``extra_exprs``."""
    return docs.selectExpr(
        DOC_ID_EXPRESSION, *KEY_EXPRESSIONS, f"{TEXT_EXPRESSION} AS text", *extra_exprs
    )


def repeat(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 1 in ``index_col``.

    Exploding in two stages keeps the arrays small even for very large counts.
    """
    chunk_starts = df.filter(f"{count_col} > 0").withColumn(
        index_col, expr(f"explode(sequence(1L, {count_col}, {_REPEAT_STEP}L))")
    )
    chunk_end = f"least({count_col}, {index_col} + {_REPEAT_STEP - 1})"
    return chunk_starts.withColumn(
        index_col, expr(f"explode(sequence({index_col}, {chunk_end}))")
    )


def remove(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Keep one row, with all its columns, for each ``KEY`` flagged as ``kept``.

    ``keep_flags`` must have one row for each row of ``docs``.
    """
    per_key = keep_flags.groupBy(*KEY).agg(
        F.max("kept").alias("kept"), count("*").alias("n_rows")
    )
    affected_keys = materialise(per_key.filter("NOT kept OR n_rows > 1"), "removals")
    keyed_rows = docs.selectExpr("struct(*) AS row", *KEY_EXPRESSIONS)
    retained = keyed_rows.join(
        broadcast_if_small(affected_keys), KEY, "left_anti"
    ).select("row")
    duplicate_keys = affected_keys.filter("kept")
    if not duplicate_keys.isEmpty():
        duplicates = keyed_rows.join(
            broadcast_if_small(duplicate_keys), KEY, "left_semi"
        )
        deduplicated = duplicates.groupBy(*KEY).agg(
            min_by("row", to_json("row")).alias("row")
        )
        retained = retained.union(deduplicated.select("row"))
    return retained.select("row.*")
