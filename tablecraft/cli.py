"""Run any job from the command line. Options are derived from the job's keyword arguments."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from tablecraft.errors import DataQualityError, SchemaError
from tablecraft.jobs import get_all_jobs
from tablecraft.session import build_session

# A scheduled run must not fall back to a scratch directory or the default run date.
_REQUIRED_OPTIONS = ("output_dir", "run_day")


def _add_options(parser: argparse.ArgumentParser, job_fn: Callable) -> None:
    for name, parameter in inspect.signature(job_fn).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        flag = "--" + name.replace("_", "-")
        default = parameter.default
        if isinstance(default, bool):
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
            continue
        arg_type = {date: date.fromisoformat, type(None): str}.get(
            type(default), type(default)
        )
        if name in _REQUIRED_OPTIONS:
            parser.add_argument(flag, type=arg_type, required=True)
        else:
            parser.add_argument(
                flag, type=arg_type, default=default, help="default: %(default)s"
            )


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to all registered jobs."""
    parser = argparse.ArgumentParser(
        prog="tablecraft", description="Run one job on Spark."
    )
    commands = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job_fn in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job_fn)
        summary = description.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(name, help=summary, description=description)
        command.add_argument(
            "input_dir", help="folder that holds the raw Parquet tables"
        )
        command.add_argument(
            "--save-as", help="new folder in which to store the result as Parquet"
        )
        _add_options(command, job_fn)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> int:
    """Run the job named on the command line and return the exit status."""
    jobs = jobs or get_all_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    job_fn = jobs[options.pop("job")]
    save_as = options.pop("save_as")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tablecraft").setLevel(logging.INFO)
    try:
        result = job_fn(build_session(), **options)
    except (SchemaError, DataQualityError, FileExistsError) as error:
        print(f"tablecraft: {error}", file=sys.stderr)
        return 1
    if save_as:
        result.write.parquet(save_as)
    else:
        result.show(truncate=40)
    return 0
