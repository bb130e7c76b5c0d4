"""Test that jobs recover from executor loss."""

from __future__ import annotations

from threading import Lock

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.definitions import run_reference_query
from tests.support import assert_same_rows
from trovemark.jobs import JOBS

# Jobs write concurrently, and Spark fails if two threads remove the same block at once.
_EXECUTOR_LOSS_LOCK = Lock()


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard every shuffle output and cached block."""
    spark_env = spark._jsc.sc().env()
    with _EXECUTOR_LOSS_LOCK:
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "job", ["daily_cycle", "history_backfill_merge", "item_positions"]
)
def test_job_survives_executor_loss_before_writes_and_after_run(
    spark, rough, monkeypatch, job
):
    original_write = DataFrameWriter.parquet

    def write_after_executor_loss(writer: DataFrameWriter, path: str) -> None:
        simulate_executor_loss(spark)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
    result_df = JOBS[job](spark, rough)
    result_df.collect()
    simulate_executor_loss(spark)
    assert_same_rows(result_df, run_reference_query(job, rough))
