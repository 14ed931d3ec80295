"""Command-line interface with one subcommand per job and the job's parameters as options."""

from __future__ import annotations

import argparse
import collections.abc
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from matinee.plans import (
    classifiers,
    curation,
    evaluation,
    loading,
    page_features,
    profiling,
    programs,
    refreshing,
    saved_classifiers,
    serving,
    splitting,
    titles,
    training,
)
from matinee.session import get_or_create_session
from matinee.streaming import jobs as streaming_jobs

_JOB_MODULES = (
    programs,
    loading,
    curation,
    profiling,
    titles,
    splitting,
    training,
    serving,
    refreshing,
    evaluation,
    page_features,
    classifiers,
    saved_classifiers,
    streaming_jobs,
)

Jobs = Mapping[str, Callable[..., DataFrame]]

JOBS: Jobs = {
    name: getattr(module, name) for module in _JOB_MODULES for name in module.__all__
}

_DESCRIPTION = "Movie recommendation and web page classification on Spark."

_OPTION_HELP = {
    "data_dir": "the folder that holds the input tables",
    "output": "where to publish; by default a new folder under spark.checkpoint.dir",
    "model": "the path of a published model; a recommender defaults to the data folder's vectors",
    "k": "the length of each list",
    "rank": "the length of the user and movie vectors",
    "penalty": "the weight of the L2 penalty",
    "steps": "the largest number of gradient steps",
    "n_features": "the measurements in a line of a page file; by default as in most lines",
    "recall": "the share of the true matches to find",
    "interval": "keep running and look for new files this often, such as '1 minute'",
    "files_per_batch": "the most files to take in one batch",
}


def build_parser(
    jobs: Jobs = JOBS, purpose: str = _DESCRIPTION
) -> argparse.ArgumentParser:
    """Build an argument parser from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(prog="matinee", description=purpose)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job).replace("`", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        type_hints = typing.get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter, type_hints[parameter.name])
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to a new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="N",
            help="rows to print (default: 50)",
        )
        subparser.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting, which overrides the recommended one; may be repeated",
        )
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, type_hint: object
) -> None:
    required = parameter.default is inspect.Parameter.empty
    default = None if required else parameter.default
    default_help = "" if default is None else f"(default: {default})"
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=next(iter(typing.get_args(type_hint)), type_hint),
        nargs="+" if typing.get_origin(type_hint) is collections.abc.Sequence else None,
        required=required,
        default=default,
        help=f"{_OPTION_HELP.get(parameter.name, '')} {default_help}".strip(),
    )


def main(
    argv: Sequence[str] | None = None, jobs: Jobs = JOBS, purpose: str = _DESCRIPTION
) -> None:
    """Run one job and print the first rows of its result."""
    options = vars(build_parser(jobs, purpose).parse_args(argv))
    job_name = options.pop("job")
    save_path = options.pop("save")
    show_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("matinee").setLevel(logging.INFO)
    spark = get_or_create_session(f"matinee {job_name}", dict(options.pop("conf")))
    spark.sparkContext.setLogLevel("WARN")
    result = jobs[job_name](spark, **options)
    if save_path:
        result.write.parquet(save_path)
        result = spark.read.parquet(save_path)
    if show_rows:
        result.show(show_rows, truncate=100)
