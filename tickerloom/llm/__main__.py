"""Command-line interface for running a corpus operator on a data directory and saving the result."""

import argparse
import inspect

from tickerloom.llm import queries
from tickerloom.session import build_session


def main() -> None:
    """Run the selected query and write the result to a new Parquet directory."""
    parser = argparse.ArgumentParser(
        prog="tickerloom.llm", description="Corpus preparation on Apache Spark."
    )
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument("data_dir", help="the folder with documents.parquet")
            subparser.add_argument("out_dir", help="a new folder for the result")
            subparser.set_defaults(query=query)
    args = parser.parse_args()
    args.query(build_session(), args.data_dir).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()
