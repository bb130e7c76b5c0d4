"""Write the mart tables and run data quality tests on the output."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from trovemark.operators.quality import require_passed, run_tests
from trovemark.plans.marts.dimension import DIM_ASSETS, asset_dimension
from trovemark.plans.marts.fact import FCT_PORTFOLIO, portfolio_fact, value_assets
from trovemark.plans.marts.latest import newest_prices, newest_rates
from trovemark.plans.marts.staging import (
    register_view,
    stage_assets,
    stage_prices,
    stage_rates,
)
from trovemark.runtime import materialise, output_folder, run_concurrently
from trovemark.sources import folders
from trovemark.sources.sinks import replace_table, write_report
from trovemark.sources.tables import ASSETS_HISTORY, Histories, table_path

TEST_REPORT = "test_report"


class Marts(NamedTuple):
    """The tables written by a single mart build."""

    dimension: DataFrame
    fact: DataFrame
    test_report: DataFrame


def run_dimension_tests(dimension: DataFrame) -> DataFrame:
    """Check that ``asset_sk`` is unique and the identifier columns are not null."""
    return run_tests(
        dimension, DIM_ASSETS, ["asset_sk"], ["asset_sk", "asset_id", "item_id"]
    )


def run_fact_tests(fact: DataFrame) -> DataFrame:
    """Check that ``asset_sk`` is unique and the key, price and exchange rate are not null."""
    not_null_columns = ["asset_sk", "current_price_usd", "usd_pln_rate"]
    return run_tests(fact, FCT_PORTFOLIO, ["asset_sk"], not_null_columns)


def _write_test_report(test_results: DataFrame, folder: str, strict: bool) -> DataFrame:
    report = write_report(test_results, folder, TEST_REPORT)
    if strict:
        require_passed(report)
    return report


def write_marts(histories: Histories, folder: str) -> tuple[DataFrame, DataFrame]:
    """Overwrite the dimension and fact tables in ``folder`` and register every model as a view.

    The three history tables are aggregated concurrently. Existing marts are not overwritten until
    both new ones are materialised on shared storage, so a failure on bad input leaves them intact.
    """
    register_view(stage_assets(histories.assets), "stg_assets")
    register_view(stage_prices(histories.prices), "stg_prices")
    register_view(stage_rates(histories.rates), "stg_exchange_rates")
    prices = register_view(newest_prices(histories.prices), "latest_prices")
    rates = register_view(newest_rates(histories.rates), "latest_exchange_rates")

    spark = prices.sparkSession
    write_dimension = partial(replace_table, folder=folder, name=DIM_ASSETS)
    is_rebuild = folders.exists(spark, table_path(folder, DIM_ASSETS))
    dimension, prices, rates = run_concurrently(
        spark,
        partial(
            materialise if is_rebuild else write_dimension,
            asset_dimension(histories.assets),
        ),
        partial(materialise, prices),
        partial(materialise, rates),
    )
    fact = value_assets(dimension, prices, rates)
    if is_rebuild:
        fact = materialise(fact)
        dimension = write_dimension(dimension)
    fact = replace_table(fact, folder, FCT_PORTFOLIO)
    return register_view(dimension, DIM_ASSETS), register_view(fact, FCT_PORTFOLIO)


def validate_marts(
    dimension: DataFrame, fact: DataFrame, folder: str, strict: bool
) -> Marts:
    """Run the data quality tests and return the marts with their test report.

    With ``strict``, failed tests raise an error after the report is written.
    """
    report = _write_test_report(
        run_dimension_tests(dimension).union(run_fact_tests(fact)), folder, strict
    )
    return Marts(dimension, fact, report)


def build_marts(histories: Histories, folder: str, strict: bool = False) -> Marts:
    """Overwrite both marts in ``folder``, then test them. Test failures do not roll back the build."""
    return validate_marts(*write_marts(histories, folder), folder, strict)


def dim_assets_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild and test only the asset dimension."""
    folder = output_folder(spark, data_dir, output_dir)
    history = ASSETS_HISTORY.read(spark, data_dir)
    dimension = replace_table(asset_dimension(history), folder, DIM_ASSETS)
    _write_test_report(run_dimension_tests(dimension), folder, strict)
    return dimension


def fct_portfolio_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild and test both marts, and return the portfolio fact table."""
    folder = output_folder(spark, data_dir, output_dir)
    return build_marts(Histories.read(spark, data_dir), folder, strict).fact


def mart_quality_tests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild and test both marts, and return the results of the eight data quality tests."""
    folder = output_folder(spark, data_dir, output_dir)
    return build_marts(Histories.read(spark, data_dir), folder, strict).test_report


def portfolio_as_of(
    spark: SparkSession, data_dir: str, cutoff: datetime | None = None
) -> DataFrame:
    """Build a point-in-time portfolio fact table from the history before ``cutoff`` (exclusive).

    The default cutoff is the start of the latest snapshot's month, giving the prior month's close.
    """
    if cutoff is None:
        reference_date = ASSETS_HISTORY.last_day(spark, data_dir) or date.today()
        cutoff = datetime(reference_date.year, reference_date.month, 1)
    return portfolio_fact(Histories.before(spark, data_dir, cutoff))
