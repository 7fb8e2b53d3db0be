"""Run a built-in corpus query and write its result: ``python -m linkloom.llm QUERY TABLES_DIR OUTPUT_DIR``."""

import argparse
import inspect
from collections.abc import Sequence

from linkloom.llm import queries
from linkloom.session import build_session
from linkloom.sources.folders import fail_if_exists, write_table
from linkloom.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    public_queries = {
        name: query_fn
        for name, query_fn in inspect.getmembers(queries, inspect.isfunction)
        if query_fn.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser(
        prog="linkloom.llm", description="Prepare a corpus for language models."
    )
    parser.add_argument(
        "--master", help="the Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="query")
    for name, query_fn in public_queries.items():
        subparser = subparsers.add_parser(
            name, help=query_fn.__doc__, description=query_fn.__doc__
        )
        subparser.add_argument("tables_dir")
        subparser.add_argument(
            "output_dir", help="a new folder for the result, as Parquet"
        )
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    fail_if_exists(spark, args.output_dir)
    with scratch_scope(spark):
        write_table(public_queries[args.name](spark, args.tables_dir), args.output_dir)


if __name__ == "__main__":
    main()
