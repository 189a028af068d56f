"""Apply one corpus operator to the tables of a data folder, and store its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from keelgap import session
from keelgap.llm import queries
from keelgap.storage.workspace import scratch

_QUERIES = (
    queries.repeated_passages,
    queries.formatted_conversations,
    queries.language_model_scores,
    queries.languages,
    queries.sentence_pieces,
    queries.nearest_vectors,
    queries.toxicity_scores,
    queries.jaccard_join,
    queries.source_mix,
    queries.exact_dedup,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the named query and clean up its intermediate results."""
    parser = argparse.ArgumentParser(prog="keelgap.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir")
        subparser.add_argument("output", help="new folder to write to")
    args = parser.parse_args(argv)
    spark = spark or session.session_builder().getOrCreate()
    with scratch(spark):
        args.query(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
