"""Tests that jobs with a small-input fast path return the same rows when it is disabled."""

from __future__ import annotations

import pytest

from tests.definitions import run_reference_query
from tests.support import assert_same_rows
from trovemark.jobs import JOBS
from trovemark.operators import joins, running
from trovemark.plans.ingest import topics


@pytest.fixture(scope="module")
def run_case(large, rough):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "_BROADCAST_ROWS", 0)
        patch.setattr(running, "_WINDOW_ROWS", 0)
        patch.setattr(topics, "_BLOCK_BITS", 5)
        yield lambda job: JOBS[job](large, rough).toArrow()


@pytest.mark.parametrize(
    "job",
    [
        "asset_version_history",
        "item_positions",
        "run_completeness",
        "stream_price_move_alerts",
        "topic_offset_audit",
    ],
)
def test_job_matches_reference_with_many_blocks_and_no_broadcasts(outcome, rough, job):
    assert_same_rows(outcome, run_reference_query(job, rough))
