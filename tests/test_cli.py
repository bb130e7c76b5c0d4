"""Tests for the command-line interface."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.support import parse_datetime, read_output_table, tuples
from trovemark import cli
from trovemark.jobs import JOBS

ASSET = {
    "asset_id": "a",
    "item_id": "Axe",
    "last_updated": parse_datetime("2025-03-01 07:00"),
}


@pytest.fixture
def run(spark, monkeypatch, tables, out):
    """Run a job over one unpriced asset and one failed invocation, and return the exit status."""
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    failed_invocation = (1, "consumer", parse_datetime("2025-03-01 07:04:59"), 1, 5.0)
    dir_args = [
        "--data-dir",
        tables(assets_history=[ASSET], run_log=[failed_invocation]),
        "--output-dir",
        out,
    ]
    return lambda job, *options: cli.main([job, *dir_args, *options])


def test_every_job_has_help_and_is_in_the_readme(capsys):
    parser = cli.build_parser()
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    for job in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job, "--help"])
        assert "--output-dir" in capsys.readouterr().out
        assert f"`{job}`" in readme


def test_failed_quality_checks_exit_nonzero_only_in_strict_mode(run):
    assert run("mart_quality_tests") == 0
    assert run("mart_quality_tests", "--strict") == 1


def test_report_is_printed_and_written_under_job_name(spark, run, out, capsys):
    assert run("portfolio_as_of", "--cutoff", "2025-03-02") == 0
    assert "Axe" in capsys.readouterr().out
    assert tuples(read_output_table(spark, out, "portfolio_as_of"), "asset_id") == [
        ("a",)
    ]


def test_stream_stops_after_processing_available_data(spark, run, out):
    assert run("stream_function_alarms", "--files-per-batch", "1") == 0
    assert tuples(read_output_table(spark, out, "alerts"), "period_start") == [
        (parse_datetime("2025-03-01 07:00"),)
    ]


def test_live_ingest_has_default_trigger_interval():
    assert (
        cli.build_parser()
        .parse_args(["broker_live_ingest", "--output-dir", "out"])
        .interval
    )
