"""Command-line interface: ``python -m modelyard JOB --option value``.

Options are derived from the job function's signature, and help text from its docstring.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any, get_args, get_origin

from modelyard.catalog import JOBS, Job
from modelyard.session import get_session

_PREVIEW_ROWS = 20


def _get_argument_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    annotation = parameter.annotation
    value_type = (get_args(annotation) or (annotation,))[0]
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction, "default": parameter.default}
    kwargs = {"type": date.fromisoformat if value_type is date else value_type}
    if get_origin(annotation) is Sequence:
        kwargs["nargs"] = "+"
    if parameter.default is inspect.Parameter.empty:
        return {**kwargs, "required": True}
    return {**kwargs, "default": parameter.default, "help": "default: %(default)s"}


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    _session, *parameters = inspect.signature(job, eval_str=True).parameters.values()
    for parameter in parameters:
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}", **_get_argument_kwargs(parameter)
        )
    subparser.add_argument(
        "--result-path",
        help=f"write the result to this new Parquet folder, instead of showing {_PREVIEW_ROWS} rows",
    )


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="modelyard", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run a job. Any error terminates the process so that a scheduler can detect the failure.

    An empty training set also fails here, whereas calling the job directly returns an empty result.
    """
    options = vars(build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    result_path = options.pop("result_path")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("modelyard").setLevel(logging.INFO)

    result = inspect.unwrap(jobs[name])(get_session(f"modelyard {name}"), **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(_PREVIEW_ROWS, truncate=60)
