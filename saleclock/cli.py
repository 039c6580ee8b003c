"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

import saleclock
from saleclock.catalog import JOBS
from saleclock.errors import SaleclockError
from saleclock.session import build_session, enable_shuffle_sizing
from saleclock.sources.imports import import_table
from saleclock.sources.schemas import PARQUET_TABLES
from saleclock.sources.warehouse import Warehouse

_OPTION_HELP = {
    "out_dir": "folder for the tables that the job stores (default: a new scratch folder)",
    "published_dir": "read the published analysis tables from here instead of deriving them",
}


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> int:
    """Run one job, show or save its result, and return the exit code."""
    options = vars((parser or build_parser()).parse_args(argv))
    job, master, save_path, num_rows = (
        options.pop(name) for name in ("job", "master", "save", "rows")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(saleclock.__name__).setLevel(logging.INFO)
    spark = build_session(master)
    enable_shuffle_sizing(spark)
    try:
        result_df = job(spark, **options)
    except SaleclockError as error:
        print(f"saleclock: {error}", file=sys.stderr)
        return 1

    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(num_rows, truncate=False)
    publish_failed = (
        "published" in result_df.columns and not result_df.first().published
    )
    return 1 if publish_failed else 0


def build_parser(
    jobs: Mapping[str, Callable] = JOBS, description: str = saleclock.__doc__
) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master (default: that of spark-submit, or local)"
    )
    common.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    common.add_argument(
        "--rows", type=int, default=20, help="rows to show (default: 20)"
    )

    parser = argparse.ArgumentParser(prog="saleclock", description=description)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)

    def add_command(name: str, job: Callable) -> argparse.ArgumentParser:
        job_doc = inspect.getdoc(job)
        summary = job_doc.splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=job_doc, parents=[common]
        )
        subparser.set_defaults(job=job)
        return subparser

    for name, job in jobs.items():
        _add_job_arguments(add_command(name, job), job)
    if jobs is not JOBS:
        return parser

    subparser = add_command("import_table", _import_table)
    subparser.add_argument("name", choices=list(PARQUET_TABLES))
    subparser.add_argument("location", help="Parquet file or folder to take over")
    subparser.add_argument("out_dir", help="folder to store the table in")
    subparser.add_argument(
        "--rename", action="append", default=[], metavar="THEIRS=OURS"
    )
    return parser


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    subparser.add_argument("data_dir", help="folder of the input tables")
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if default is False:
            subparser.add_argument(flag, action="store_true")
        elif default is None:
            subparser.add_argument(flag, help=_OPTION_HELP[name])
        else:
            help_text = f"default: {default}"
            subparser.add_argument(
                flag, type=type(default), default=default, help=help_text
            )


def _import_table(
    spark: SparkSession, name: str, location: str, out_dir: str, rename: Sequence[str]
) -> DataFrame:
    """Import a table written by another tool, such as pandas."""
    column_mapping = dict(pair.split("=", 1) for pair in rename)
    return import_table(Warehouse(spark, out_dir), name, location, column_mapping)
