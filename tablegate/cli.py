"""Command-line interface. Run ``python -m tablegate``, or pass this package's ``__main__.py`` to ``spark-submit``."""

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tablegate import plans, streaming
from tablegate.operators.scoring import CriticalFailures
from tablegate.runtime.session import start_session
from tablegate.runtime.workspace import scratch_scope

Job = Callable[..., DataFrame]

_OPTION_TYPES = {str: str, str | None: str, int: int, float: float}


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Collect the module's public functions that require exactly ``spark`` and ``data_dir`` and return a DataFrame."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        signature = inspect.signature(function)
        required = [
            key
            for key, value in signature.parameters.items()
            if value.default is value.empty
        ]
        if (
            required == ["spark", "data_dir"]
            and signature.return_annotation is DataFrame
            and not name.startswith("_")
        ):
            jobs[name] = function
    return jobs


def find_jobs() -> dict[str, Job]:
    """Discover all jobs in the ``plans`` and ``streaming`` packages."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's parameters as options."""
    parser = argparse.ArgumentParser(
        prog="tablegate", description="Validate, repair and score tables with Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        docstring = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder with the input tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            option = "--" + parameter.name.replace("_", "-")
            if parameter.annotation is bool:
                subparser.add_argument(option, action="store_true")
            elif option_type := _OPTION_TYPES.get(parameter.annotation):
                help_text = (
                    None if parameter.default is None else "default: %(default)s"
                )
                subparser.add_argument(
                    option, type=option_type, default=parameter.default, help=help_text
                )
        subparser.add_argument(
            "--save-to",
            help="new folder for the whole result; otherwise its first rows are shown",
        )
        subparser.add_argument(
            "--master", help="Spark master, if spark-submit does not set it"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run one job. Return exit code 1 if its quality gate is enabled and a critical check fails, otherwise 0."""
    options = vars(_build_parser(jobs or find_jobs()).parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("save_to")
    spark = start_session(options.pop("master"))
    with scratch_scope():
        try:
            result_df = job(spark, **options)
        except CriticalFailures as exc:
            print(exc, file=sys.stderr)
            return 1
        if output_dir:
            result_df.write.parquet(output_dir)
        else:
            result_df.show(100, truncate=60)
    return 0
