"""Tests for the shared history, archiving, mart publishing, model catalog and audit trail."""

from __future__ import annotations

import math
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.definitions import run_reference_query
from tests.support import (
    append_file,
    assert_same_rows,
    parse_datetime,
    run_query,
    read_output_table,
    tuples,
)
from trovemark.jobs import JOBS
from trovemark.plans.history.compaction import compact_in_place, history_compaction
from trovemark.plans.history.retention import history_retention_archive
from trovemark.plans.marts import build
from trovemark.plans.marts.fact import portfolio_fact
from trovemark.plans.marts.publication import mart_atomic_publish, open_marts
from trovemark.plans.producer.audit import inventory_audit_trail
from trovemark.sources.sinks import SUCCESS_MARKER, append_history
from trovemark.sources.tables import ASSETS_HISTORY, PRICES_HISTORY, Histories

MONDAY = parse_datetime("2025-03-10 07:00")
TUESDAY = MONDAY + timedelta(days=1)


def inject_write_failure(monkeypatch, path_suffix: str, corrupt_output) -> None:
    """Fail the next write to a path ending in ``path_suffix`` after running ``corrupt_output``."""
    original_write = DataFrameWriter.parquet

    def write_then_fail(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        if path.endswith(path_suffix):
            monkeypatch.undo()
            corrupt_output(Path(path))
            raise OSError("stopped on purpose")

    monkeypatch.setattr(DataFrameWriter, "parquet", write_then_fail)


def test_appended_and_compacted_rows_read_as_one_table(spark, tables, out, monkeypatch):
    old = ("Axe", 1.0, MONDAY)
    late = ("Bow", 2.0, MONDAY)
    new = ("Cap", 3.0, TUESDAY)
    input_dir = tables(prices_history=[old, old])
    history_compaction(spark, input_dir, out)
    batch_df = spark.createDataFrame([old, late, new], PRICES_HISTORY.schema)
    append_history(batch_df, out, PRICES_HISTORY, "first")
    assert tuples(
        read_output_table(spark, out, "prices_history"), *batch_df.columns
    ) == [old, old, late, new]
    assert tuples(PRICES_HISTORY.read_days(spark, out, TUESDAY.date(), None)) == [new]

    def delete_monday_files(table_path: Path) -> None:
        for file in table_path.glob("history_day=2025-03-10/*/*.parquet"):
            file.unlink()

    inject_write_failure(
        monkeypatch, f"{out}/prices_history.parquet", delete_monday_files
    )
    with pytest.raises(OSError):
        compact_in_place(spark, out)
    compact_in_place(spark, out)
    assert tuples(PRICES_HISTORY.read(spark, out)) == [old, late, new]
    assert len(list(Path(out).glob("prices_history.parquet/*/batch=*"))) == 2
    with pytest.raises(ValueError, match="appended rows"):
        history_compaction(spark, input_dir, out)


def test_shared_history_cycle_is_idempotent(spark, rough, out):
    JOBS["shared_history_cycle"](spark, rough, out)
    rerun_df = JOBS["shared_history_cycle"](spark, rough, out)
    assert_same_rows(rerun_df, run_reference_query("shared_history_cycle", rough))


def test_failed_build_preserves_published_marts(spark, tables, out, monkeypatch):
    def make_asset(asset_id: str) -> dict:
        return {"asset_id": asset_id, "item_id": "Axe", "last_updated": MONDAY}

    def get_asset_ids(marts) -> list[list[tuple]]:
        return [tuples(mart, "asset_id") for mart in marts]

    input_dir = tables(assets_history=[make_asset("a")])
    assert open_marts(spark, out) is None
    mart_atomic_publish(spark, input_dir, out, once=True)
    initial_marts = open_marts(spark, out)
    append_file(input_dir, ASSETS_HISTORY, [make_asset("b")])
    for path_suffix in ("fct_portfolio.parquet", "batch=1"):
        inject_write_failure(
            monkeypatch, path_suffix, lambda path: (path / SUCCESS_MARKER).unlink()
        )
        with pytest.raises(OSError):
            mart_atomic_publish(spark, input_dir, out)
        assert get_asset_ids(open_marts(spark, out)) == [[("a",)]] * 2
    published_rows = tuples(
        mart_atomic_publish(spark, input_dir, out), "mart_build", "asset_id"
    )
    assert published_rows == [("current", "a"), ("current", "b"), ("previous", "a")]
    assert (
        get_asset_ids(initial_marts) == [[("a",)]] * 2
        and read_output_table(spark, out, "test_report").count() == 8
    )


def test_valuation_failure_during_rebuild_preserves_both_marts(
    spark, tables, out, monkeypatch
):
    first, second = (
        {"asset_id": name, "item_id": "Axe", "last_updated": MONDAY} for name in "ab"
    )

    def get_asset_ids() -> list[list[tuple]]:
        marts = (
            read_output_table(spark, out, name)
            for name in ("dim_assets", "fct_portfolio")
        )
        return [tuples(mart, "asset_id") for mart in marts]

    input_dir = tables(assets_history=[first])
    build.fct_portfolio_build(spark, input_dir, out)
    append_file(input_dir, ASSETS_HISTORY, [second])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        failing_expr = "string(raise_error('stopped on purpose')) AS asset_id"
        patch.setattr(build, "value_assets", lambda df, *_: df.selectExpr(failing_expr))
        build.fct_portfolio_build(spark, input_dir, out)
    assert get_asset_ids() == [[("a",)]] * 2
    build.fct_portfolio_build(spark, input_dir, out)
    assert get_asset_ids() == [[("a",), ("b",)]] * 2


def test_retention_preserves_mart_results_and_archives_without_duplicates(
    spark, rough, tmp_path
):
    retained_dir, rerun_dir, archive_dir = (
        str(tmp_path / name) for name in ("kept", "again", "archive")
    )
    history_retention_archive(spark, rough, retained_dir, archive_dir, keep_days=20)
    history_retention_archive(spark, rough, retained_dir, archive_dir, keep_days=3)
    history_retention_archive(spark, retained_dir, rerun_dir, archive_dir, keep_days=3)
    fact_df = portfolio_fact(Histories.read(spark, rerun_dir))
    assert_same_rows(fact_df, run_reference_query("fct_portfolio_build", rough))
    archived_df = PRICES_HISTORY.read(spark, archive_dir)
    combined_df = PRICES_HISTORY.read(spark, rerun_dir).union(archived_df)
    assert_same_rows(combined_df, PRICES_HISTORY.read(spark, rough))
    assert archived_df.count() > combined_df.count() / 2


def test_audit_trail_restores_point_in_time_inventory(spark, rough, out):
    inventory_audit_trail(spark, rough, out, as_of=parse_datetime("2100-01-01"))
    upserted = run_reference_query("inventory_upsert", rough).drop_columns("outcome")
    assert_same_rows(read_output_table(spark, out, "inventory"), upserted)
    inventory_audit_trail(spark, rough, out, as_of=parse_datetime("2000-01-01"))
    assert_same_rows(
        read_output_table(spark, out, "inventory"), run_query(rough, "FROM inventory")
    )


def test_model_catalog_profiles_every_column(spark, rough):
    def load_reference_table(model: str, model_type: str):
        job = f"{model}_build" if model_type == "table" else model
        return (
            run_query(rough, f"FROM {model}")
            if model_type == "source"
            else run_reference_query(job, rough)
        )

    catalog_rows = JOBS["model_catalog"](spark, rough).toArrow().to_pylist()
    model_types = {row["model"]: row["stored_as"] for row in catalog_rows}
    models = {
        model: load_reference_table(model, model_type)
        for model, model_type in model_types.items()
    }
    assert len(models) == 10 and len(catalog_rows) == sum(
        t.num_columns for t in models.values()
    )
    for row in catalog_rows:
        table = models[row["model"]]
        assert table.column_names[row["column_no"] - 1] == row["column_name"]
        column = table[row["column_name"]]
        values = column.drop_null().to_pylist()
        assert (row["row_count"], row["null_count"]) == (len(column), column.null_count)
        assert row["distinct_values"] == pytest.approx(
            len(set(map(str, values))), rel=0.05, abs=2
        )
        numbers, days = [None], [None]
        if row["data_type"] in ("date", "timestamp_ntz"):
            days = sorted(parse_datetime(value.isoformat()).date() for value in values)
        elif row["data_type"] != "string":
            numbers = sorted(filter(math.isfinite, map(float, values))) or numbers
        assert (row["min_number"], row["max_number"]) == (numbers[0], numbers[-1])
        assert (row["first_day"], row["last_day"]) == (days[0], days[-1])
