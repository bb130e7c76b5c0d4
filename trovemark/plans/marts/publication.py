"""Atomic publishing of the dimension and fact marts.

Each build is written alongside the published one and made visible by a single small commit
write. Builds rotate through a fixed set of slots, so an open build remains readable while the
next two are published.
"""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemark.plans.marts.build import Marts, validate_marts, write_marts
from trovemark.plans.marts.dimension import DIM_ASSETS
from trovemark.plans.marts.fact import FCT_PORTFOLIO
from trovemark.runtime import output_folder
from trovemark.sources.sinks import append_batch, list_completed_batches
from trovemark.sources.tables import ASSETS_HISTORY, Histories, table_path

PUBLICATIONS = "publications"

_NUM_SLOTS = 3
_COMPARED_COLUMNS = (
    """asset_id item_id quantity current_price_usd price_fetched_at usd_pln_rate
    rate_fetched_at current_value_pln pnl_total_pln""".split()
)


def _count_published_builds(spark: SparkSession, folder: str) -> int:
    return len(list_completed_batches(spark, folder, PUBLICATIONS))


def _slot_path(folder: str, build_number: int) -> str:
    return f"{folder}/builds/{build_number % _NUM_SLOTS}"


def open_marts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame] | None:
    """Return the dimension and fact tables published in ``folder``, or None if there are none."""
    if not (num_published := _count_published_builds(spark, folder)):
        return None
    slot_path = _slot_path(folder, num_published - 1)
    read_parquet = spark.read.parquet
    return read_parquet(table_path(slot_path, DIM_ASSETS)), read_parquet(
        table_path(slot_path, FCT_PORTFOLIO)
    )


def publish_marts(histories: Histories, folder: str, strict: bool = False) -> Marts:
    """Build both marts, publish them atomically, then validate them. Assumes a single writer."""
    spark = histories.assets.sparkSession
    build_number = _count_published_builds(spark, folder)
    marts = write_marts(histories, _slot_path(folder, build_number))
    commit_marker_df = spark.range(1, numPartitions=1).select(
        F.lit(build_number % _NUM_SLOTS).alias("slot")
    )
    append_batch(commit_marker_df, folder, PUBLICATIONS, str(build_number))
    return validate_marts(*marts, folder, strict)


def _label_build(label: str, dimension_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    keys_df = dimension_df.select("asset_id", "asset_sk", "last_updated")
    joined_df = keys_df.join(fact_df.select(_COMPARED_COLUMNS), "asset_id")
    return joined_df.select(F.lit(label).alias("mart_build"), "*")


def mart_atomic_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime | None = None,
    once: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Publish both marts atomically and return the rows of the current and previous builds.

    The build uses rows before ``cutoff``, or all rows by default. If no build exists and neither
    ``once`` nor ``cutoff`` is set, the previous day's build is published first as a baseline.
    """
    folder = output_folder(spark, data_dir, output_dir)
    if not (once or cutoff or _count_published_builds(spark, folder)):
        last_day = ASSETS_HISTORY.last_day(spark, data_dir) or date.today()
        publish_marts(
            Histories.before(spark, data_dir, datetime.combine(last_day, time())),
            folder,
        )
    previous_marts = open_marts(spark, folder)
    if cutoff:
        histories = Histories.before(spark, data_dir, cutoff)
    else:
        histories = Histories.read(spark, data_dir)
    publish_marts(histories, folder, strict)
    current_df = _label_build("current", *open_marts(spark, folder))
    return (
        _label_build("previous", *previous_marts).union(current_df)
        if previous_marts
        else current_df
    )
