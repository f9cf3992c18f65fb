"""Command-line interface: ``python -m docloom JOB --source FOLDER [--output FOLDER] [options]``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from types import ModuleType

from pyspark.sql import DataFrame

import docloom.jobs
from docloom.session import build_session
from docloom.sources.store import Store

type Job = Callable[..., DataFrame]

RESULT_TABLE = "result"

# argparse settings by job parameter type. Parameters of other types are only available to Python callers.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    Decimal: {"type": Decimal},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    bool: {"action": argparse.BooleanOptionalAction},
    Sequence[str]: {"nargs": "*"},
    Sequence[str] | None: {"nargs": "*"},
}


def discover_jobs() -> dict[str, Job]:
    """Return the jobs from all modules in ``docloom.jobs``, keyed by name."""
    modules = pkgutil.walk_packages(docloom.jobs.__path__, "docloom.jobs.")
    return {
        name: job
        for module in modules
        for name, job in get_module_jobs(importlib.import_module(module.name)).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module`` whose first two parameters are ``spark`` and ``source``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's parameters as options."""
    parser = argparse.ArgumentParser(prog="docloom", description=docloom.__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or discover_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        parameters = inspect.signature(job).parameters
        for parameter in parameters.values():
            if (
                kwargs := _ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation)
            ) is not None:
                option = f"--{parameter.name.replace('_', '-')}"
                if parameter.default is parameter.empty:
                    subparser.add_argument(option, required=True, **kwargs)
                else:
                    subparser.add_argument(
                        option,
                        default=parameter.default,
                        help="default: %(default)s",
                        **kwargs,
                    )
        if "output" not in parameters:
            subparser.add_argument(
                "--output",
                dest="result_location",
                help=f"publish the table {RESULT_TABLE!r} here",
            )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows of the result to print"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run one job and return the exit code: 0 on success, 1 on failure."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    rows_to_show = options.pop("show")
    result_location = options.pop("result_location", None)
    logging.basicConfig()
    logging.getLogger("docloom").setLevel(logging.INFO)
    try:
        spark = build_session(f"docloom {job.__name__}")
        result_df = job(spark, **options)
        if result_location:
            with Store(spark, result_location).publish(job=job.__name__) as draft:
                result_df = draft.write(RESULT_TABLE, result_df)
        if rows_to_show:
            result_df.show(rows_to_show)
    except Exception:
        logging.getLogger(__name__).exception("%s failed", job.__name__)
        return 1
    return 0
