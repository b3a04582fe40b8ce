"""Apply one corpus operator to the tables of a folder, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from coldframe.llm import queries
from coldframe.session import build_session

REPORTS = (
    queries.url_verdicts,
    queries.language_id,
    queries.toxicity_severity,
    queries.license_scan,
    queries.jaccard_groups,
    queries.repeated_passages,
    queries.benchmark_leaks,
    queries.bm25_search,
    queries.bpe_round_trip,
    queries.warc_round_trip,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per report, using its docstring as help text."""
    parser = argparse.ArgumentParser("coldframe.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        name = report.__name__.replace("_", "-")
        help_text = report.__doc__.replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=help_text, description=report.__doc__
        )
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
        subparser.set_defaults(report=report)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report selected on the command line."""
    args = build_parser().parse_args(argv)
    spark = build_session(args.report.__name__)
    args.report(spark, args.data_dir).write.parquet(args.output)
