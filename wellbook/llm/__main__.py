"""Run one corpus query on a folder of tables: python -m wellbook.llm NAME --data DATA."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wellbook.llm import queries
from wellbook.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and show its first rows, or write the full result to Parquet."""
    query_help = "\n".join(
        f"{name:25}{query.__doc__}" for name, query in QUERIES.items()
    )
    parser = argparse.ArgumentParser(
        description=__doc__,
        epilog=query_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument("--data", required=True, help="folder of input tables")
    parser.add_argument("--save", help="new folder for the result as Parquet")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session(args.master)
    result_df = QUERIES[args.name](spark, args.data)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
