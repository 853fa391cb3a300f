"""Command-line interface: `rollbook <job> --data-dir <folder> [options]`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from rollbook.catalog import JOB_PACKAGES, Job, discover_jobs, get_job_summary
from rollbook.session import build_session
from rollbook.storage import read_report, write_report


def build_parser(packages: Sequence[str] = JOB_PACKAGES) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing its keyword-only parameters as options."""
    parser = argparse.ArgumentParser(
        prog="rollbook", description="Run a reporting job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in sorted(discover_jobs(packages).items()):
        subparser = subparsers.add_parser(
            name, help=get_job_summary(job), description=inspect.getdoc(job)
        )
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of Parquet tables"
        )
        subparser.add_argument(
            "--output-dir",
            help="where to deliver, the main result under the job's name",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        for option, default in _get_job_options(job).items():
            _add_option(subparser, option, default)
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[str] = JOB_PACKAGES
) -> None:
    """Parse the command-line arguments and run the selected job from `packages`."""
    args = build_parser(packages).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)
    job = discover_jobs(packages)[args.job]
    param_names = list(inspect.signature(job).parameters)[1:]
    spark = build_session(f"rollbook {args.job}", args.master)
    result_df = job(spark, **{name: getattr(args, name) for name in param_names})
    if args.output_dir:
        path = f"{args.output_dir.rstrip('/')}/{args.job}"
        write_report(result_df, path)
        result_df = read_report(spark, path)
    if args.show:
        result_df.show(args.show)


def _get_job_options(job: Job) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    if isinstance(default, bool):
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, tuple):
        kwargs = {"nargs": "+", "type": type(default[0])}
    else:
        kwargs = {"type": str if default is None else type(default)}
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help="default: %(default)s",
        **kwargs,
    )
