"""Builders for small test corpora. All texts are synthetic."""

import random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from keelgap.storage.workspace import create_local_table

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "doc variant row copies kept size node root identity n_rows _salt pool draw weight target "
    "verdict score count start end ids word origin digest held_out keep_id nth"
).split()


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in CLASHING_COLUMNS if name not in df.columns}
    )


def make_documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build documents with id, text, ``extra_schema`` and columns that test for name collisions."""
    schema = ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    return with_clashing_columns(create_local_table(spark, rows, schema)).coalesce(3)


def words(rng: random.Random, n: int, alphabet: str = "abcdefghijklmnop") -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n)]


def random_text(rng: random.Random, n: int, alphabet: str = "abcdefghijklmnop") -> str:
    return " ".join(words(rng, n, alphabet))


def run_duckdb_query(data_dir: str, statement: str):
    """Run a DuckDB statement against the tables in ``data_dir`` and return an Arrow table."""
    connection = duckdb.connect()
    for name in ("documents", "labels", "embeddings"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(statement).to_arrow_table()


def uses_python_udf(df: DataFrame, capsys) -> bool:
    df.explain()
    plan = capsys.readouterr().out
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
