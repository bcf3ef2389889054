"""Command-line interface. Exits with 0 on success, 1 on job failure and 2 on invalid arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from tallymill.commands import JOBS
from tallymill.plans.registry import REPORTS
from tallymill.session import build_session

log = logging.getLogger(__name__)

Commands = Mapping[str, Callable]


def run_report(
    spark: SparkSession,
    report: Callable,
    data_dir: str,
    output: str | None,
    settings: Sequence[str],
) -> None:
    """Run a report and write it as Parquet, or show its first rows."""
    parameters = inspect.signature(report).parameters
    arguments = {}
    for key, _, raw_value in (setting.partition("=") for setting in settings):
        if key not in parameters:
            raise ValueError(f"{report.__name__} has no argument {key!r}")
        default = parameters[key].default
        is_number = isinstance(default, (int, float))
        arguments[key] = type(default)(raw_value) if is_number else raw_value
    result_df = report(spark, data_dir, **arguments)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


def main(
    argv: Sequence[str] | None = None,
    reports: Commands = REPORTS,
    jobs: Commands = JOBS,
) -> int:
    arguments = vars(_build_parser(reports, jobs).parse_args(argv))
    command = arguments.pop("command")
    if command == "list":
        print(
            "\n".join(
                f"{name:<28}{_get_docstring_summary(report)}"
                for name, report in reports.items()
            )
        )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        spark = SparkSession.getActiveSession() or build_session(f"tallymill {command}")
        if command in jobs:
            jobs[command](spark, **arguments)
        else:
            run_report(spark, reports[arguments.pop("name")], **arguments)
    except Exception:
        log.exception("%s failed", command)
        return 1
    return 0


def _build_parser(reports: Commands, jobs: Commands) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallymill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the reports.")
    report = subparsers.add_parser("report", help=_get_docstring_summary(run_report))
    report.add_argument("name", choices=reports, metavar="name")
    report.add_argument(
        "--data-dir", required=True, type=_filled, help="the folder of Parquet tables"
    )
    report.add_argument("--output", type=_filled, help="a new folder for the result")
    report.add_argument(
        "--set", dest="settings", action="append", default=[], metavar="ARGUMENT=VALUE"
    )
    for name, job in jobs.items():
        command = subparsers.add_parser(
            name,
            help=_get_docstring_summary(job),
            description=_get_docstring_summary(job),
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            required = parameter.default is parameter.empty
            option = "--" + parameter.name.replace("_", "-")
            command.add_argument(
                option, type=_filled, required=required, default=parameter.default
            )
    return parser


def _filled(text: str) -> str:
    if not text.strip():
        raise argparse.ArgumentTypeError("must not be blank")
    return text


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")
