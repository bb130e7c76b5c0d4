"""End-to-end daily pipeline: produce, ingest, build and test."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trovemark.plans.ingest.load import decoded_once, load_batch
from trovemark.plans.marts.build import build_marts
from trovemark.plans.producer.publish import RunInputs, publish_run, run_name
from trovemark.runtime import output_folder
from trovemark.sources.events import decode_events
from trovemark.sources.tables import Histories


def daily_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    inventory_dir: str | None = None,
    responses_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish a run, load its events, rebuild and test the marts, and return the fact table.

    Events are loaded into working copies of the history tables, as a batch named after the run.
    Each stage overwrites earlier attempts of the same run, so the job can be restarted at any point.
    """
    output_path = output_folder(spark, data_dir, output_dir)
    inputs = RunInputs.read(spark, inventory_dir or data_dir, responses_dir or data_dir)
    run_time = run_time or inputs.last_run_time()
    if run_time is not None:
        records = publish_run(inputs, output_path, run_time)
        with decoded_once(decode_events(records.select("topic", "payload"))) as decoded:
            load_batch(decoded, output_path, run_name(run_time), lineage=["topic"])
    return build_marts(
        Histories.working_copies(spark, data_dir, output_path), output_path, strict
    ).fact
