"""Command-line interface: run one of five report jobs on raw files, or any other report on a directory of tables."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from curbline import catalog
from curbline.jobs import (
    complaint_report,
    destination_report,
    landing,
    pickup_report,
    segment_report,
    word_report,
)
from curbline.plans.zones.layers import LEGACY_SKIPPED_ZONES
from curbline.session import build_session
from curbline.sources.folders import require_paths_absent
from curbline.sources.sinks import write_table

_LEGACY_HELP = "reproduce the figures of the legacy report"
_REJECTS_HELP = "new folder for the skipped rows"


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process's command-line arguments."""
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        args.pop("run")(build_session(), **args)
    except FileExistsError as error:
        parser.exit(1, f"curbline: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="curbline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, job, **path_args: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.run.__doc__
        )
        subparser.set_defaults(run=job.run)
        for arg_name, help_text in path_args.items():
            subparser.add_argument(arg_name, help=help_text)
        return subparser

    output_help = "new folder for the report"
    zones_help = "GeoJSON file of the zones"

    segments = add_command(
        "segments",
        segment_report,
        violations="ticket CSV files",
        centerlines="street map CSV file",
        output=output_help,
    )
    segments.add_argument("--legacy", action="store_true", help=_LEGACY_HELP)
    segments.add_argument(
        "--aliases", help="CSV file of county spellings and their borough codes"
    )

    destinations = add_command(
        "destinations",
        destination_report,
        trips="yellow trip CSV files",
        zones=zones_help,
        output=output_help,
    )
    destinations.add_argument(
        "-k", type=int, default=3, help="destinations per borough (default: 3)"
    )
    destinations.add_argument("--rejects", help=_REJECTS_HELP)

    complaints = add_command(
        "complaints",
        complaint_report,
        complaints="complaint CSV files",
        output=output_help,
    )
    complaints.add_argument(
        "--free-form-dates", action="store_true", help="accept dates in any human style"
    )
    complaints.add_argument("--rejects", help=_REJECTS_HELP)

    pickups = add_command(
        "pickups", pickup_report, trips="green trip CSV files", zones=zones_help
    )
    pickups.add_argument(
        "--hour",
        type=int,
        choices=range(24),
        default=10,
        metavar="HOUR",
        help="default: 10",
    )
    pickups.add_argument("--rejects", help=_REJECTS_HELP)

    for taxi_parser in (destinations, pickups):
        taxi_parser.add_argument(
            "--id-property",
            help="property with each zone's id, for a layer in several files",
        )
        taxi_parser.add_argument(
            "--skip-zones",
            type=int,
            nargs="+",
            default=(),
            metavar="ID",
            help="zones to leave out",
        )
        legacy_kwargs = {"dest": "skip_zones", "const": LEGACY_SKIPPED_ZONES}
        taxi_parser.add_argument(
            "--legacy", action="store_const", help=_LEGACY_HELP, **legacy_kwargs
        )

    add_command("words", word_report, text="UTF-8 text files", output=output_help)

    land = add_command(
        "land", landing, files="delivered CSV files", data_dir="folder of tables"
    )
    land.add_argument("--feed", required=True, choices=landing.FEEDS)

    _add_report_subparsers(
        subparsers.add_parser(
            "report", help="Any report by name, over a folder of Parquet tables."
        )
    )
    return parser


def _add_report_subparsers(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, report in catalog.discover_reports().items():
        summary = catalog.get_report_summary(report).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=report.__doc__
        )
        subparser.set_defaults(run=_with_output_writer(report))
        subparser.add_argument("data_dir", help="folder of tables")
        subparser.add_argument("output", help="folder for the result")
        for option, default in catalog.get_report_options(report).items():
            if option != "output":
                subparser.add_argument(
                    f"--{option.replace('_', '-')}",
                    default=default,
                    **_infer_argument_kwargs(default),
                )


def _infer_argument_kwargs(default: object) -> dict:
    if default is False:
        return {"action": "store_true"}
    arg_type = {int: int, float: float, date: date.fromisoformat}.get(
        type(default), str
    )
    return {
        "type": arg_type,
        "nargs": "+" if isinstance(default, tuple) else None,
        "help": "default: %(default)s",
    }


def _with_output_writer(report: catalog.Report) -> Callable:
    """Wrap a report to write its result as Parquet, unless it takes ``output`` and handles its own writes."""
    if "output" in catalog.get_report_options(report):
        return report

    def run(spark: SparkSession, data_dir: str, output: str, **options) -> None:
        require_paths_absent(spark, output)
        write_table(report(spark, data_dir, **options), output)

    return run
