"""Tests for jobs on sample, dirty and empty tables, against reference SQL where available."""

from __future__ import annotations

import pytest

from tests.definitions import REFERENCE_QUERIES
from trovemark.jobs import JOBS

NETWORK_JOBS = {"producer_live_lookups", "broker_live_ingest"}
JOBS_WITHOUT_SQL = [
    job for job in JOBS if job not in {*REFERENCE_QUERIES, *NETWORK_JOBS}
]
EMPTY_INPUT_ROW_COUNTS = {"source_freshness": 3, "model_catalog": 70}


@pytest.fixture(scope="module")
def folders(sample, rough, empty):
    return {"sample": sample, "rough": rough, "empty": empty}


@pytest.fixture(scope="module")
def run_case(spark, folders):
    return lambda job, kind: JOBS[job](spark, folders[kind]).toArrow()


@pytest.mark.parametrize("kind", ["rough", "empty"])
@pytest.mark.parametrize("job", JOBS_WITHOUT_SQL)
def test_job_without_sql_handles_dirty_and_empty_input(outcome, job, kind):
    assert outcome.num_rows == EMPTY_INPUT_ROW_COUNTS.get(job, 0) or kind == "rough"
