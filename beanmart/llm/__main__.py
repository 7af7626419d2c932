"""Run a text preprocessing query on a corpus directory. See ``python -m beanmart.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from beanmart.llm import queries
from beanmart.session import build_session

QUERIES = (
    queries.page_texts,
    queries.document_licenses,
    queries.quality_verdicts,
    queries.quality_sample,
    queries.toxicity_scores,
    queries.near_duplicate_groups,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.source_mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m beanmart.llm", description="Prepare text for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "corpus", help="the folder that holds the Parquet tables"
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
