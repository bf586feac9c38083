"""Command-line interface: `python -m furrow JOB --input FOLDER [--output FOLDER] [options]`."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

import furrow
from furrow.models.learners import ALL_LEARNERS, Learner
from furrow.plans import (
    catalog,
    composites,
    experiments,
    features,
    imagery,
    intervals,
    landcover,
    mapping_run,
    merged_models,
    patches,
    places,
    points,
    regional_models,
    series,
)
from furrow.session import build_session
from furrow.sources.tables import store
from furrow.streaming import landcover as landcover_streams
from furrow.streaming import pixels as pixel_streams
from furrow.streaming import requests as request_streams

_JOB_MODULES = (
    catalog,
    places,
    imagery,
    composites,
    intervals,
    series,
    points,
    patches,
    landcover,
    features,
    regional_models,
    merged_models,
    experiments,
    mapping_run,
    pixel_streams,
    landcover_streams,
    request_streams,
)

# Any function in these modules whose first two parameters are `spark` and `data_dir` is registered as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


def _get_learner(name: str) -> Learner:
    learners_by_name = {learner.name: learner for learner in ALL_LEARNERS}
    if name not in learners_by_name:
        raise argparse.ArgumentTypeError(
            f"unknown model {name!r}; choose from {list(learners_by_name)}"
        )
    return learners_by_name[name]


# argparse options for keyword-only job parameters, keyed by type. Other types can only be set from Python.
_ARGPARSE_OPTIONS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
    str: {"type": str},
    str | None: {"type": str},
    Sequence[str]: {"nargs": "*"},
    Sequence[str] | None: {"nargs": "+"},
    Sequence[int]: {"type": int, "nargs": "+"},
    Mapping[str, str]: {"type": json.loads, "metavar": "JSON"},
    Mapping[str, int]: {"type": json.loads, "metavar": "JSON"},
    Learner: {"type": _get_learner},
    Sequence[Learner]: {"type": _get_learner, "nargs": "+"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using its docstring as help and keyword-only parameters as options."""
    parser = argparse.ArgumentParser(prog="furrow", description=furrow.__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters
        command = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        command.add_argument(
            "--input", required=True, help="the folder of the input tables"
        )
        if "out_dir" in parameters:
            command.add_argument(
                "--output", required=True, help="the folder that the job writes into"
            )
        else:
            command.add_argument(
                "--output",
                help=f"store the result as <OUTPUT>/{name} instead of showing a few rows",
            )
        for parameter in parameters.values():
            if (
                parameter.kind is parameter.KEYWORD_ONLY
                and parameter.annotation in _ARGPARSE_OPTIONS_BY_TYPE
            ):
                option = f"--{parameter.name.replace('_', '-')}"
                command.add_argument(
                    option,
                    default=argparse.SUPPRESS,
                    **_ARGPARSE_OPTIONS_BY_TYPE[parameter.annotation],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("job")
    data_dir = options.pop("input")
    out_dir = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("furrow").setLevel(logging.INFO)
    job, spark = JOBS[name], build_session()
    if "out_dir" in inspect.signature(job).parameters:
        job(spark, data_dir, out_dir, **options)
    elif out_dir:
        store(job(spark, data_dir, **options), f"{out_dir}/{name}")
    else:
        job(spark, data_dir, **options).show()
