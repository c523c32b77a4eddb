"""Run one corpus query and write its result: `python -m tableferry.llm near_dedup --data IN --output OUT`."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tableferry.execution import WorkFolder
from tableferry.llm import queries
from tableferry.session import build_session


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the `queries` module, keyed by name."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    return {
        name: func
        for name, func in functions
        if func.__module__ == queries.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI with `argv`, which defaults to the process's command-line arguments."""
    parser = argparse.ArgumentParser(
        prog="tableferry.llm", description="Run a corpus operator over a whole table."
    )
    parser.add_argument("query", choices=sorted(find_queries()))
    parser.add_argument(
        "--data", required=True, help="the folder with the corpus tables"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    with WorkFolder(spark):
        find_queries()[args.query](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
