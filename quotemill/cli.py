"""Run any job from the command line."""

from __future__ import annotations

import argparse
import dataclasses
import datetime as dt
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from quotemill.operators.trades import Strategy
from quotemill.plans import (
    company_extracts,
    daily_loads,
    enrichment,
    exploration,
    loads,
    model_inputs,
    model_selection,
    price_extracts,
    signals,
    training,
    warehouse,
    watchlists,
    workflow,
)
from quotemill.session import build_session
from quotemill.streaming import jobs as stream_jobs

JOB_MODULES = (
    workflow,
    company_extracts,
    price_extracts,
    loads,
    daily_loads,
    enrichment,
    exploration,
    warehouse,
    watchlists,
    model_inputs,
    training,
    model_selection,
    signals,
    stream_jobs,
)


def _strategies(text: str) -> dict[str, Strategy]:
    return {name: Strategy(**params) for name, params in json.loads(text).items()}


def _candidate(text: str) -> model_selection.Candidate:
    name, *hyperparams = text.split(":")
    return model_selection.Candidate(name, *map(int, hyperparams))


# Maps a job parameter's type annotation to its argparse settings.
_OPTION_TYPES = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "dt.date": {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "Sequence[str]": {"nargs": "*"},
    "Sequence[float]": {"nargs": "+", "type": float},
    "Sequence[Sequence[str]]": {"nargs": "*", "action": "append"},
    "Sequence[Candidate]": {
        "nargs": "+",
        "type": _candidate,
        "metavar": "MODEL:DEPTH:ESTIMATORS",
    },
    "Mapping[str, Strategy]": {"type": _strategies, "metavar": "JSON"},
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _build_parser(
    program: str, modules: Sequence[ModuleType]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=__doc__)
    commands = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job)
        command.add_argument(
            "data_dir",
            nargs="+",
            help="folders of input tables or warehouses, searched in order",
        )
        command.add_argument(
            "--master",
            help="a Spark master, such as local[*]; not needed under spark-submit",
        )
        command.add_argument(
            "--result",
            help="a new folder to save the result in, instead of showing its first rows",
        )
        for parameter in _get_job_parameters(job):
            if dataclasses.is_dataclass(parameter.default):
                for field in dataclasses.fields(parameter.default):
                    _add_option(
                        command,
                        field.name,
                        field.type,
                        getattr(parameter.default, field.name),
                    )
            else:
                _add_option(
                    command, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(
    command: argparse.ArgumentParser, name: str, annotation: str, default: object
) -> None:
    is_required = default is inspect.Parameter.empty
    settings = (
        {"required": True}
        if is_required
        else {"default": default, "help": "default: %(default)s"}
    )
    command.add_argument(
        "--" + name.replace("_", "-"),
        **settings,
        **_OPTION_TYPES[annotation.removesuffix(" | None")],
    )


def _build_job_arguments(
    job: Callable[..., DataFrame], options: dict[str, object]
) -> dict[str, object]:
    """Build the job's keyword arguments, reassembling dataclass parameters such as a strategy from their options."""
    arguments = dict(options)
    for parameter in _get_job_parameters(job):
        if dataclasses.is_dataclass(parameter.default):
            fields = {
                field.name: arguments.pop(field.name)
                for field in dataclasses.fields(parameter.default)
            }
            arguments[parameter.name] = dataclasses.replace(parameter.default, **fields)
    return arguments


def main(
    arguments: Sequence[str] | None = None,
    program: str = "quotemill",
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> None:
    """Parse the command-line arguments and run the selected job from ``modules``."""
    options = vars(_build_parser(program, modules).parse_args(arguments))
    job = options.pop("job")
    master = options.pop("master")
    output_dir = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("quotemill").setLevel(logging.INFO)
    result = job(build_session(master), **_build_job_arguments(job, options))
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()
