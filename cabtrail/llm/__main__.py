"""Run one corpus operator, with its production settings, on a folder of tables."""

import argparse
import inspect
from collections.abc import Sequence

from cabtrail.llm import queries
from cabtrail.session import build_session

QUERIES = (
    queries.predicted_languages,
    queries.toxicity_scores,
    queries.secret_spans,
    queries.document_likelihood,
    queries.deduplicated_lines,
    queries.text_duplicates,
    queries.embedding_duplicates,
    queries.nearest_neighbours,
    queries.source_mixture,
    queries.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and write the selected query's result as Parquet."""
    parser = argparse.ArgumentParser(prog="cabtrail.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=inspect.getdoc(query).replace("%", "%%")
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", required=True, help="folder of the corpus tables"
        )
        subparser.add_argument("--output", required=True, help="new Parquet folder")
    args = parser.parse_args(argv)
    args.query(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
