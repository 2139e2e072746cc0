"""Command-line entry point: run a corpus operator on a data directory and save the result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from creditloom.llm import queries
from creditloom.runtime import start_session

QUERIES = (
    queries.benchmark_leaks,
    queries.document_fingerprints,
    queries.packed_sequences,
    queries.quality_scores,
    queries.jaccard_components,
    queries.document_languages,
    queries.token_counts,
    queries.surrogate_texts,
    queries.language_model_scores,
    queries.balanced_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(
        prog="creditloom.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir", help="folder that holds the tables")
        subparser.add_argument("result_dir", help="new Parquet folder for the result")
    args = parser.parse_args(argv)
    spark = start_session(args.query.__name__)
    args.query(spark, args.data_dir).write.parquet(args.result_dir)


if __name__ == "__main__":
    main()
