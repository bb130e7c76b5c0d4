"""Type 2 slowly changing dimension (SCD) that tracks asset attributes over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemark.functions.text import surrogate_key
from trovemark.operators.joins import broadcast_if_small
from trovemark.operators.running import (
    BlockWindowFunction,
    lead,
    previous,
    sum_before,
    with_window_columns,
)
from trovemark.operators.spells import (
    STEPS_PER_MASK,
    pack_steps,
    find_top_ranked_intervals,
)
from trovemark.plans.marts.dimension import ATTRIBUTES
from trovemark.plans.marts.staging import stage_assets
from trovemark.runtime import materialise, output_folder
from trovemark.sources.sinks import replace_table
from trovemark.sources.tables import ASSETS_HISTORY

ASSET_VERSIONS = "asset_versions"


def _build_state_intervals(
    assets_history: DataFrame, runs: DataFrame, run_count: int
) -> DataFrame:
    """Group consecutive runs with the same asset ``state`` into ``first_seen``/``last_seen`` intervals."""
    numbered_runs = with_window_columns(
        runs, [], ["last_updated"], {"run_no": sum_before(F.lit(1))}, run_count
    )
    run_lookup = broadcast_if_small(numbered_runs.fillna({"run_no": 0}), run_count)
    run_no, block = F.col("run_no"), F.col("block")
    packed = pack_steps(
        assets_history.join(run_lookup, "last_updated"),
        ["asset_id", (run_no - run_no % STEPS_PER_MASK).alias("block"), *ATTRIBUTES],
        run_no % STEPS_PER_MASK,
    )
    return (
        find_top_ranked_intervals(
            stage_assets(packed), ["asset_id", "block"], ATTRIBUTES
        )
        .withColumns({"first": block + F.col("first"), "last": block + F.col("last")})
        .join(run_lookup.toDF("first_seen", "first"), "first", "left")
        .join(run_lookup.toDF("last_seen", "last"), "last", "left")
        .select(
            "asset_id", "first_seen", "last_seen", F.struct(*ATTRIBUTES).alias("state")
        )
    )


def asset_versions(assets_history: DataFrame) -> DataFrame:
    """Return one row per asset version, valid until the next version starts.

    A version starts whenever the staged attributes differ from the previous snapshot, even if
    they revert to earlier values. Only intervals that open or close a version are kept for
    the numbering step.
    """
    runs = materialise(assets_history.select("last_updated").distinct())
    run_count = runs.count()
    state = F.col("state")
    first_seen = F.col("first_seen")
    next_interval = F.col("after")

    def with_asset_window(df: DataFrame, **columns: BlockWindowFunction) -> DataFrame:
        return with_window_columns(
            df, ["asset_id"], [first_seen], columns, most_per_key=run_count
        )

    intervals = with_asset_window(
        _build_state_intervals(assets_history, runs, run_count),
        before=previous(state),
        after=lead(F.struct(first_seen, state)),
    )
    boundaries = intervals.select(
        "asset_id",
        first_seen,
        "last_seen",
        state,
        next_interval.first_seen.alias("valid_to"),
        (~state.eqNullSafe(F.col("before"))).alias("opens"),
        (~state.eqNullSafe(next_interval.state)).alias("closes"),
    ).filter("opens or closes")
    return (
        with_asset_window(
            boundaries,
            closed=sum_before(F.col("closes").cast("int")),
            opened=previous(first_seen),
        )
        .filter("closes")
        .withColumn("version_no", (F.zeroifnull("closed") + 1).cast("int"))
        .select(
            surrogate_key("asset_id", "version_no").alias("version_sk"),
            "asset_id",
            "version_no",
            "state.*",
            F.when(F.col("opens"), first_seen)
            .otherwise(F.col("opened"))
            .alias("valid_from"),
            "valid_to",
            "last_seen",
        )
    )


def asset_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Collapse the daily snapshots into versions and write them to a table."""
    versions = asset_versions(ASSETS_HISTORY.read(spark, data_dir))
    return replace_table(
        versions, output_folder(spark, data_dir, output_dir), ASSET_VERSIONS
    )
