"""Run any job from the command line: ``python -m holdfast <job> --input DIR [--output DIR]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from holdfast import plans, streaming
from holdfast.reporting import logger
from holdfast.session import build_session


def iso_date(text: str) -> date:
    return date.fromisoformat(text)


def yes_or_no(text: str) -> bool:
    return bool(["no", "yes"].index(text))


# Job parameters exposed on the command line: parameter name -> (flag, type, help text).
OPTIONS = {
    "output_dir": ("--output", str, "folder of the stored tables"),
    "registry_dir": (
        "--registry",
        str,
        "folder of the model registry, if not the input folder",
    ),
    "metrics_dir": (
        "--metrics",
        str,
        "folder of the metric tables, if not the input folder",
    ),
    "model_name": ("--model", str, "name of the registered model"),
    "run_date": ("--run-date", iso_date, "the day of the run, as YYYY-MM-DD"),
    "files_per_batch": ("--files-per-batch", int, "most input files per micro-batch"),
    "multi_line": ("--multi-line", yes_or_no, "no, if no CSV value holds a line break"),
    "trial_count": ("--trials", int, "number of trials"),
    "count": ("--count", int, "how many to list"),
}


def discover_jobs() -> dict[str, Callable]:
    """Return the ``JOBS`` of every module in ``plans`` and ``streaming``, keyed by job name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            module_jobs = getattr(importlib.import_module(module.name), "JOBS", ())
            jobs |= {job.__name__: job for job in module_jobs}
    return jobs


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Run a churn job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs().items():
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--result", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        parameters = set(inspect.signature(job).parameters)
        if "monitor" in parameters:
            parameters.add("run_date")
        for parameter, (flag, arg_type, help_text) in OPTIONS.items():
            if parameter in parameters:
                subparser.add_argument(
                    flag, dest=parameter, type=arg_type, help=help_text
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    options = {k: v for k, v in vars(args).items() if k in OPTIONS and v is not None}
    monitor_param = inspect.signature(args.job).parameters.get("monitor")
    if monitor_param and "run_date" in options:
        options["monitor"] = replace(
            monitor_param.default, run_date=options.pop("run_date")
        )

    logging.basicConfig(format="%(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    result_df = args.job(build_session(args.master), args.input, **options)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=40)
