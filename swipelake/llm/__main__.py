"""Run one corpus operator over a data folder, and print or save its report."""

from argparse import ArgumentParser
from collections.abc import Sequence

from swipelake.llm.queries import REPORTS
from swipelake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser("python -m swipelake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__.replace("%", "%%")
        )
        subparser.set_defaults(report=report)
        subparser.add_argument("data", help="a folder of corpus tables")
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the report to this new folder"
        )
    arguments = parser.parse_args(argv)
    with build_session() as spark:
        result = arguments.report(spark, arguments.data)
        if arguments.save:
            result.write.parquet(arguments.save)
        else:
            result.show(truncate=60)


if __name__ == "__main__":
    main()
