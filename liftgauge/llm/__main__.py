"""Run one ready-made corpus query on a data folder, and store or show its result."""

import argparse
import inspect

from liftgauge import catalog
from liftgauge.session import build_session
from liftgauge.sources.outputs import OutputFolder


def main() -> None:
    """Parse the command-line arguments and run the selected query."""
    queries = catalog.queries("llm")
    parser = argparse.ArgumentParser(prog="liftgauge.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in queries.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(query).replace("%", "%%")
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument("--output-dir", help="where to store the result")
    args = parser.parse_args()

    spark = build_session()
    result_df = queries[args.query](spark, args.data_dir)
    if args.output_dir:
        result_df = OutputFolder(spark, args.output_dir).write_table(
            args.query, result_df
        )
    result_df.show(truncate=60)


if __name__ == "__main__":
    main()
