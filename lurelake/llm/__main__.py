"""Run one corpus operator on a data directory and write the result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser

from lurelake import build_session
from lurelake.llm import queries

QUERIES = (
    queries.embedding_dedup,
    queries.piece_round_trip,
    queries.language_id,
    queries.toxicity,
    queries.url_filter,
    queries.secret_scan,
    queries.decontamination,
    queries.line_dedup,
    queries.jaccard_join,
    queries.pii_pseudonyms,
)


def main() -> None:
    parser = ArgumentParser(prog="python -m lurelake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument("folder", help="the folder that holds the tables")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args()
    args.query(build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
