"""Tests that jobs produce correct tables after repeated failures and restarts.

The streams read three files of randomly ordered rows, one per micro-batch, so every batch contains
late events and redeliveries of earlier ones.
"""

from __future__ import annotations

import inspect
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.definitions import REFERENCE_QUERIES, run_reference_query
from tests.rough_tables import generate_dirty_rows
from tests.support import append_file, assert_same_rows, write_tables
from trovemark.jobs import JOBS
from trovemark.sources.events import union_histories
from trovemark.sources.sinks import SUCCESS_MARKER
from trovemark.sources.tables import HISTORIES, RUN_LOG, TOPIC_RECORDS
from trovemark.streaming.runner import TriggerConfig

INJECTED_FAILURE_MESSAGE = "stopped on purpose"


def has_parameter(job: str, parameter: str) -> bool:
    return parameter in inspect.signature(JOBS[job]).parameters


@pytest.fixture(scope="module")
def in_three_files(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("three")
    rows_by_table = generate_dirty_rows(seed=2)
    for table in (TOPIC_RECORDS, RUN_LOG):
        stream_rows = rows_by_table[table.name]
        append_file(input_dir, table, stream_rows[0::3])
        append_file(input_dir, table, stream_rows[1::3])
        rows_by_table[table.name] = stream_rows[2::3]
    return write_tables(input_dir, **rows_by_table)


@pytest.fixture(scope="module")
def countdowns():
    """Yield the remaining write count per output directory.

    The last write stores its data files but fails without leaving a success marker.
    """
    counters = {}
    original_write = DataFrameWriter.parquet

    def write_or_fail(writer: DataFrameWriter, path: str) -> None:
        remaining = next(
            next(
                counters[parent] for parent in Path(path).parents if parent in counters
            )
        )
        if remaining > 0:
            original_write(writer, path)
        if remaining == 1:
            Path(path, SUCCESS_MARKER).unlink(missing_ok=True)
        if remaining <= 1:
            raise OSError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_or_fail)
        yield counters


@pytest.fixture(scope="module")
def run_case(spark, in_three_files, countdowns, tmp_path_factory):
    output_root = tmp_path_factory.mktemp("outputs")

    def run_with_restarts(job: str):
        """Fail on write 1, 3, 9, ... until the job succeeds. Return the restart count and rows."""
        output_dir = output_root / job
        options = (
            {"pace": TriggerConfig(files_per_batch=1)}
            if has_parameter(job, "pace")
            else {}
        )
        for restarts in count():
            countdowns[output_dir] = count(3**restarts, -1)
            try:
                result_df = JOBS[job](spark, in_three_files, str(output_dir), **options)
            except Exception as error:
                if INJECTED_FAILURE_MESSAGE not in str(error):
                    raise
                continue
            if job == "history_backfill_merge":
                result_df = union_histories(
                    [history.read(spark, str(output_dir)) for history in HISTORIES]
                )
            return restarts, result_df.toArrow()

    return run_with_restarts


# The result of mart_atomic_publish depends on previous builds, so it has its own restart tests.
WRITER_JOBS = [
    j
    for j in REFERENCE_QUERIES
    if has_parameter(j, "output_dir") and j != "mart_atomic_publish"
]


@pytest.mark.parametrize("job", WRITER_JOBS[::-1])
def test_job_matches_reference_after_restarts(outcome, in_three_files, job):
    restarts, rows = outcome
    assert restarts > 0
    assert_same_rows(rows, run_reference_query(job, in_three_files))
