"""LLM data operators with production settings, each taking a SparkSession and a data directory.

The directory holds the Parquet tables ``documents``, ``labels``, ``embeddings`` and ``conversations``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from keelgap.llm import (
    chat,
    language_id,
    mixing,
    piece_encoding,
    toxicity,
    vector_search,
)
from keelgap.llm.exact_dedup import find_exact_duplicates
from keelgap.llm.jaccard_join import cluster_near_duplicates
from keelgap.llm.lm_scoring import score_documents
from keelgap.llm.pieces import PieceModel
from keelgap.llm.repeats import remove_repeated_spans
from keelgap.llm.shingles import SimilarityConfig
from keelgap.llm.training import held_out

WEIGHT_CYCLE = (3, 1, 2)
MIX_CONFIG = mixing.MixConfig(budget=1.5, max_epochs=2.0)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes and summarise the result per document."""
    return remove_repeated_spans(
        read_table(spark, data_dir, "documents"), min_length=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "CAST(size(spans) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a single text, with the spans of the assistant's messages."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a recurrent language model trained on 90% of the corpus."""
    return score_documents(read_table(spark, data_dir, "documents"), held_out(10))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with a neural network trained on 80% of the corpus."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out(5))
    model = language_id.train(docs.filter("NOT held_out"))
    return language_id.identify(docs, model, carry=("doc_id", "held_out"))


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and the SHA-256 digest of the decoded text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = piece_encoding.encode(docs, PieceModel.load(), decoded=True)
    return encoded.withColumn("decoded_sha256", sha2("text", 256)).drop("text")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by inner product, quantising to 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", vector_search.quantise(col("embedding"), 256).alias("vector")
    )
    return vector_search.top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the binary labels in the ``labels`` table."""
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    return toxicity.train(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected severity, from 0 (clean) to 2, and whether it is toxic."""
    return toxicity.score(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(4, 0.85)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate words from each document to a mix of 150% of the corpus, capped at two epochs."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.allocate_copies(
        docs, mixing.assign_round_robin_weights(docs, WEIGHT_CYCLE), MIX_CONFIG
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, choosing the largest id in each group as the document to keep."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )
