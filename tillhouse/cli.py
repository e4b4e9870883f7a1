"""Command-line interface: `python -m tillhouse <job> --source <folder> --out <folder>`.

A job's keyword-only parameters become its CLI options. Databases are configured through JSON files
with the `url` and any other Spark JDBC options, so credentials never appear on the command line.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import JOBS
from tillhouse.session import JOB_SETTINGS, create_job_session, use_default_settings
from tillhouse.sources.database import Database
from tillhouse.sources.scratch import tidy_workspace
from tillhouse.sources.tables import Source

_LOCATION_HELP = "a folder, or the .json settings of a database"


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run the selected job, then save its result or show the first rows."""
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    result_path = options.pop("result")
    show_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    spark = create_job_session(job_name)
    for option_name in ("source", "landing", "database"):
        if options.get(option_name):
            options[option_name] = _open_source(spark, options[option_name])
    with use_default_settings(spark, JOB_SETTINGS), tidy_workspace(spark):
        result_df = jobs[job_name](spark, **options)
        if result_path:
            result_df.write.parquet(result_path)
        elif show_rows:
            result_df.show(show_rows, truncate=40)


def _open_source(spark: SparkSession, path: str) -> Source:
    if not path.endswith(".json"):
        return path
    settings = json.loads(Path(path).read_text(encoding="utf-8"))
    database_keys = settings.keys() & {"url", "connections", "tables", "splits"}
    database_kwargs = {key: settings.pop(key) for key in database_keys}
    return Database(spark, options=settings, **database_kwargs)


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description="Run a job.")
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parser.add_argument("--source", required=True, help=f"the input: {_LOCATION_HELP}")
    for name, parameter in inspect.signature(job).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if name == "out_dir":
            parser.add_argument(
                "--out", dest=name, required=True, help="the output folder"
            )
        elif name == "database":
            parser.add_argument(
                flag, required=True, help="the .json settings of the database"
            )
        elif parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        elif default is False:
            parser.add_argument(flag, action="store_true")
        else:
            arg_type = str if default is None else type(default)
            parser.add_argument(
                flag, type=arg_type, default=default, help="default: %(default)s"
            )
    parser.add_argument(
        "--result", help="a new folder to save the job's result in, as Parquet"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="result rows to print otherwise"
    )
