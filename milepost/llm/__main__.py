"""Compute one of the corpus reports over stored tables."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from milepost.llm.queries import REPORTS
from milepost.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="milepost.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        command = subparsers.add_parser(report.__name__, help=inspect.getdoc(report))
        command.add_argument("--tables", required=True, metavar="FOLDER")
        command.add_argument(
            "--output",
            required=True,
            metavar="FOLDER",
            help="a new folder for the rows",
        )
        command.set_defaults(report=report)
    options = parser.parse_args(argv)
    options.report(
        SparkSession.getActiveSession() or build_session(), options.tables
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()
