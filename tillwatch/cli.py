"""Command-line interface: ``tillwatch JOB DATA_DIR OUT_DIR [options]``.

A job's keyword-only parameters become its CLI options. Settings dataclasses are flattened into one
option per field, so ``boosting.max_depth`` becomes ``--boosting-max-depth``.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass
from datetime import datetime
from typing import Any, get_args, get_origin

from pyspark.sql import SparkSession

from tillwatch.errors import JobError
from tillwatch.jobs import JOBS
from tillwatch.scratch import temporary_steps
from tillwatch.session import build_session
from tillwatch.sources.tables import Outputs


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _writes_tables(job: Callable) -> bool:
    return "out_dir" in inspect.signature(job).parameters


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    value_type = next(iter(get_args(annotation)), annotation)
    parser.add_argument(
        "--" + name.replace("_", "-"),
        type=datetime.fromisoformat if value_type is datetime else value_type,
        nargs="+" if get_origin(annotation) is Sequence else None,
        default=default,
        metavar=value_type.__name__.upper(),
        help="default: %(default)s",
    )


def _add_job_parser(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument(
        "out_dir", help="the folder for tables, reports and checkpoints"
    )
    parser.add_argument(
        "--save-result",
        action=argparse.BooleanOptionalAction,
        default=not _writes_tables(job),
        help="store the job's result as results/JOB; default: %(default)s",
    )
    parser.add_argument(
        "--show", type=int, metavar="ROWS", help="print rows of the result"
    )
    for option in _get_job_options(job):
        if is_dataclass(option.default):
            for field in fields(option.default):
                _add_option(
                    parser, f"{option.name}_{field.name}", field.type, field.default
                )
        else:
            _add_option(parser, option.name, option.annotation, option.default)


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        "tillwatch", description="Run a till risk analytics job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job_parser(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser.parse_args(argv)


def _get_option_value(option: inspect.Parameter, args: argparse.Namespace) -> Any:
    if not is_dataclass(option.default):
        return getattr(args, option.name)
    values = {
        f.name: getattr(args, f"{option.name}_{f.name}") for f in fields(option.default)
    }
    return type(option.default)(**values)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job selected by ``args`` and clean up its intermediate tables."""
    job = JOBS[args.job]
    options = {
        option.name: _get_option_value(option, args) for option in _get_job_options(job)
    }
    if _writes_tables(job):
        options["out_dir"] = args.out_dir
    with temporary_steps(spark):
        result_df = job(spark, args.data_dir, **options)
        if args.save_result:
            outputs = Outputs(spark, args.out_dir)
            result_df = outputs.snapshot(f"results/{args.job}").replace(result_df)
        if args.show:
            result_df.show(args.show, truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    try:
        run(build_session(), args)
    except JobError as error:
        sys.exit(f"{args.job}: {error}")
