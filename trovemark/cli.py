"""Command-line interface: one subcommand per job, with options derived from its parameters."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from trovemark.jobs import JOBS, Job
from trovemark.operators.quality import QualityError
from trovemark.runtime import output_folder
from trovemark.session import build_session
from trovemark.sources.sinks import replace_table
from trovemark.streaming.runner import TriggerConfig

_LOG = logging.getLogger(__name__)

_ARGUMENT_PARSERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}

_HELP = {
    "data_dir": "the folder with the input tables",
    "output_dir": "the folder for the tables that the job writes",
    "progress_dir": "where the stream keeps its offsets (default: under the output folder)",
    "puts_dir": "the folder with the put requests (default: the input folder)",
    "inventory_dir": "the folder with the inventory (default: the input folder)",
    "responses_dir": "the folder with the landed lookups (default: the input folder)",
    "seed": "start from an empty inventory",
    "run_time": "the time of the run, in ISO 8601",
    "cutoff": "use only rows from before this time, in ISO 8601",
    "now": "the time to count ages from, in ISO 8601 (default: the clock)",
    "first_day": "the first day to write",
    "last_day": "the last day to write",
    "days": "how many of the last days a new table gets one by one",
    "archive_dir": "the folder with the archive (default: under the output folder)",
    "keep_days": "how many days before the newest one stay whole",
    "as_of": "also restore the inventory as it was at this time, in ISO 8601",
    "once": "publish one build only, even if it is the first",
    "strict": "end with status 1 if the data fails a check",
    "to_broker": "also send the events to the broker",
    "redelivery_horizon": "drop records that come again within this time, such as '2 hours'",
}


def _parse_spark_conf(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    parameters = inspect.signature(job).parameters
    hints = get_type_hints(job)
    for name, parameter in parameters.items():
        option = "--" + name.replace("_", "-")
        param_type = (*get_args(hints[name]), hints[name])[0]
        if param_type is bool:
            subparser.add_argument(option, action="store_true", help=_HELP[name])
        elif param_type is TriggerConfig:
            subparser.add_argument(
                "--interval", help="keep running, such as every '5 minutes'"
            )
            subparser.add_argument(
                "--files-per-batch", type=int, help="the most files in a batch"
            )
            subparser.set_defaults(interval=parameter.default.interval)
        elif param_type in _ARGUMENT_PARSERS:
            required = name in ("data_dir", "output_dir")
            subparser.add_argument(
                option,
                type=_ARGUMENT_PARSERS[param_type],
                required=required,
                help=_HELP[name],
            )
    if "output_dir" not in parameters:
        subparser.add_argument(
            "--output-dir", help="write the result here, named after the job"
        )
    subparser.add_argument(
        "--show", type=int, default=20, help="the rows of the result to print"
    )
    subparser.add_argument("--master", help="where to run, such as 'local[8]'")
    subparser.add_argument(
        "--conf",
        type=_parse_spark_conf,
        action="append",
        default=[],
        help="a Spark setting as name=value",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trovemark", description="Run a portfolio job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the selected job. If it has no sink, write its result to ``--output-dir`` when set."""
    job = JOBS[options.job]
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        k: v for k, v in vars(options).items() if k in parameters and v is not None
    }
    if "pace" in parameters:
        job_kwargs["pace"] = TriggerConfig(options.interval, options.files_per_batch)
    result_df = job(spark, **job_kwargs)
    if options.output_dir and "output_dir" not in parameters:
        folder = output_folder(spark, options.data_dir, options.output_dir)
        return replace_table(result_df, folder, options.job)
    return result_df


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and return the exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("trovemark").setLevel(logging.INFO)
    spark = build_session(options.master, dict(options.conf))
    try:
        result_df = run_job(spark, options)
    except QualityError as error:
        _LOG.error("%s", error)
        return 1
    if options.show:
        result_df.show(options.show)
    return 0
