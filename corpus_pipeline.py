"""Corpus preprocessing pipeline: toxicity filtering, deduplication, source mixing, tokenization.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input schema.
"""

from pyspark.sql import DataFrame, SparkSession

from keelgap.llm import mixing, piece_encoding, queries, toxicity
from keelgap.llm.exact_dedup import drop_exact_duplicates
from keelgap.llm.jaccard_join import drop_near_duplicates
from keelgap.llm.pieces import PieceModel
from keelgap.storage.workspace import new_folder, scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled data in ``sf_dir``."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the largest id. Null and empty texts count as equal."""
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the total word count."""
    return mixing.mix_corpus(
        docs,
        mixing.assign_round_robin_weights(docs, queries.WEIGHT_CYCLE),
        queries.MIX_CONFIG,
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and SentencePiece ``ids`` per row, including duplicates."""
    return piece_encoding.encode(docs, PieceModel.load())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to the shared workspace.

    Only stage outputs are retained; intermediate data is deleted when each stage finishes.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = new_folder(spark, name)
        with scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
