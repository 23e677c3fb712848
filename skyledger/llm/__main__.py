"""Command-line interface: ``python -m skyledger.llm <query> <data_dir> [--output DIR]``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from skyledger.llm.queries import QUERIES
from skyledger.session import build_session


def parse(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="skyledger.llm",
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=QUERIES, metavar="query")
    parser.add_argument("data_dir")
    parser.add_argument(
        "--output", help="a new Parquet folder; without it, some rows are shown"
    )
    return parser.parse_args(argv)


def run(args: argparse.Namespace, spark: SparkSession) -> None:
    result = QUERIES[args.query](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    command = parse()
    with build_session(f"skyledger.llm {command.query}") as session:
        run(command, session)
