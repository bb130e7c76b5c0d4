"""Tests for input scan counts and shuffle volume per streaming micro-batch."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

import pytest
from pyspark.sql import SparkSession

from tests.support import append_file, parse_datetime, write_tables
from trovemark.jobs import JOBS
from trovemark.sources.tables import ASSETS_HISTORY, TOPIC_RECORDS

NUM_BATCHES = 8
NUM_ITEMS = 400


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of shuffle records written by all Spark jobs that ``action`` starts."""
    jvm_context = spark._jsc.sc()
    tag = uuid.uuid4().hex
    spark.sparkContext.addJobTag(tag)
    action()
    spark.sparkContext.removeJobTag(tag)
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = jvm_context.statusTracker()
    store = jvm_context.statusStore()
    jobs = [tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag)]
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds()}
    # Spark can evict a skipped stage from the status store at any time, so look up each only once.
    stage_attempts = [
        store.stageData(stage_id, False, None, False, None) for stage_id in stage_ids
    ]
    return sum(
        attempts.last().shuffleWriteRecords()
        for attempts in stage_attempts
        if attempts.nonEmpty()
    )


def make_run_events(batch_id: int) -> list[tuple]:
    """Build an inventory event and a new price per item, at minute ``batch_id`` of a fixed hour."""
    timestamp = f"2025-05-01T07:{batch_id:02}:00"
    topics = ("db-inventory-events", "market-price-events")
    fields = {"quantity": 1, "price_usd": 1 + batch_id % 2, "timestamp": timestamp}
    payloads = [
        json.dumps({"asset_id": n, "item_id": n, **fields}) for n in range(NUM_ITEMS)
    ]
    return [
        (topic, batch_id, offset, None, payload, parse_datetime(timestamp))
        for topic in topics
        for offset, payload in enumerate(payloads)
    ]


@pytest.fixture(scope="module")
def run_case(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("batches")

    def measure_shuffle_per_batch(job: str) -> list[int]:
        input_dir = write_tables(base_dir / job)
        output_dir = str(base_dir / f"{job}_out")
        shuffle_counts = []
        for batch_id in range(NUM_BATCHES):
            append_file(input_dir, TOPIC_RECORDS, make_run_events(batch_id))
            shuffle_counts.append(
                count_shuffled_rows(
                    spark, lambda: JOBS[job](spark, input_dir, output_dir)
                )
            )
        return shuffle_counts

    return measure_shuffle_per_batch


@pytest.mark.parametrize(
    "job",
    ["stream_price_daily_bars", "stream_price_move_alerts", "stream_run_valuation"],
)
def test_shuffle_volume_is_stable_across_equal_sized_batches(outcome, job):
    """Compare the shuffle volume of later batches with a baseline starting at the third batch.

    First quotes raise no alerts, so the third batch is the first to see every table populated.
    Some batches also compact changes into a snapshot, so the minimum of three is compared.
    """
    assert NUM_ITEMS <= min(outcome[5:8]) <= 1.05 * min(outcome[2:5]), outcome


@pytest.mark.parametrize(
    "job",
    ["portfolio_daily_value", "value_change_attribution", "inventory_daily_changes"],
)
def test_snapshots_are_scanned_at_most_twice(large, rough, monkeypatch, job):
    df_class, plans = type(large.range(0)), []
    original_checkpoint = df_class.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", record_plan_and_checkpoint)
    JOBS[job](large, rough).checkpoint()
    assert 0 < "".join(plans).count(f"{ASSETS_HISTORY.name}.parquet") <= 2
