"""Command-line interface for the corpus queries: ``python -m assayer.llm QUERY --data FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from assayer.llm import queries
from assayer.session import build_session

QUERIES = (
    queries.token_digests,
    queries.near_duplicate_groups,
    queries.nearest_embeddings,
    queries.document_languages,
    queries.toxicity_scores,
    queries.secret_findings,
    queries.archived_pages,
    queries.benchmark_overlaps,
    queries.documents_without_repeats,
    queries.formatted_conversations,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="assayer.llm", description="Apply a corpus operator to its whole table."
    )
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument("--data", required=True, help="folder of the tables")
        subparser.add_argument(
            "--output",
            required=True,
            help="new folder to write the result to, as Parquet",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(args.master), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
