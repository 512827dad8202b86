"""Run a job from the command line."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from seatcast import plans, streaming
from seatcast.session import get_cluster_session, get_local_session
from seatcast.sources.tables import Outputs


def discover_jobs(module: ModuleType) -> dict[str, Callable]:
    """Find public functions that require only ``spark`` and ``data_dir`` and return a DataFrame."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        signature = inspect.signature(function)
        required = [
            p.name for p in signature.parameters.values() if p.default is p.empty
        ]
        is_job = (
            required == ["spark", "data_dir"]
            and signature.return_annotation is DataFrame
        )
        if is_job and not name.startswith("_"):
            jobs[name] = function
    return jobs


def get_all_jobs() -> dict[str, Callable]:
    """Return all batch and streaming forecasting jobs, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= discover_jobs(importlib.import_module(module_info.name))
    return jobs


def _option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser(available: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="seatcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in available.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(name, help=summary, description=description)
        options = [
            p for p in list(inspect.signature(job).parameters)[2:] if p != "out_dir"
        ]
        job_parser.add_argument(
            "data_dir", nargs="+", help="folders of input tables; the first wins"
        )
        job_parser.add_argument(
            "out_dir", help="folder for everything that the job stores"
        )
        job_parser.add_argument(
            "--set",
            dest="options",
            type=_option,
            action="append",
            default=[],
            metavar="NAME=JSON",
            help=f"a job option: {', '.join(options) or 'this job has none'}",
        )
        job_parser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
    return parser


def main(argv: Sequence[str] | None = None, available: dict | None = None) -> None:
    """Run one job, write its result to ``results/<job>`` and show the first rows."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("seatcast").setLevel(logging.INFO)
    available = available or get_all_jobs()
    parser = _build_parser(available)
    args = parser.parse_args(argv)
    job = available[args.job]
    options = dict(args.options)
    job_params = inspect.signature(job).parameters
    if options.keys() - job_params.keys():
        parser.error(
            f"{args.job} has no option {', '.join(options.keys() - job_params.keys())}"
        )
    if "out_dir" in job_params:
        options["out_dir"] = args.out_dir

    spark = get_local_session(args.local) if args.local else get_cluster_session()
    table = Outputs(spark, args.out_dir).table(f"results/{args.job}")
    data_dirs = args.data_dir if len(args.data_dir) > 1 else args.data_dir[0]
    table.replace(job(spark, data_dirs, **options)).show()
    print(f"Stored in {table.current()}")
