"""Producer run metrics: completeness per run and holdings per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemark.functions.distinct_counts import (
    estimate_cardinality,
    encode_hll_entry,
    get_register_index,
)
from trovemark.functions.money import is_usable
from trovemark.functions.times import to_utc_date
from trovemark.operators.running import (
    count_distinct_values,
    previous,
    with_window_columns,
)
from trovemark.plans.marts.latest import is_valuation_pair
from trovemark.sources.tables import ASSETS_HISTORY, Histories


def run_deliveries(
    histories: Histories, truncation_threshold_pct: int = 80
) -> DataFrame:
    """Summarise each run's asset, item and priced item counts, and whether it delivered a rate.

    A run is flagged as truncated if its asset count is below ``truncation_threshold_pct`` percent
    of the previous run's.
    """
    snapshots_df = histories.assets.withColumnRenamed("last_updated", "run_ts")
    asset_counts_df = snapshots_df.groupBy("run_ts").agg(
        F.count_distinct("asset_id").alias("assets")
    )
    held_items_df = snapshots_df.select("run_ts", "item_id", F.lit(True).alias("held"))
    priced_items_df = histories.prices.filter(is_usable(F.col("price_usd"))).select(
        "timestamp", "item_id", F.lit(False)
    )
    item_counts_df = (
        held_items_df.union(priced_items_df)
        .groupBy("run_ts", "item_id")
        .agg(F.bool_or("held").alias("held"), F.bool_or(~F.col("held")).alias("priced"))
        .filter("held")
        .groupBy("run_ts")
        .agg(
            F.count("*").alias("held_items"), F.count_if("priced").alias("priced_items")
        )
    )
    rate_counts_df = (
        histories.rates.filter(is_valuation_pair())
        .groupBy(F.col("timestamp").alias("run_ts"))
        .agg(F.count("*").alias("rates"))
    )
    runs_df = with_window_columns(
        asset_counts_df.join(item_counts_df, "run_ts").join(
            rate_counts_df, "run_ts", "left"
        ),
        keys=[],
        order=["run_ts"],
        columns={"previous": previous(F.struct("run_ts", "assets"))},
        most_per_key=count_distinct_values(snapshots_df, "run_ts"),
    )
    is_truncated = (
        F.col("assets") * 100 < F.col("previous.assets") * truncation_threshold_pct
    )
    return runs_df.select(
        "run_ts",
        "assets",
        "held_items",
        "priced_items",
        F.col("rates").isNotNull().alias("has_rate"),
        F.col("previous.run_ts").alias("previous_run_ts"),
        F.col("previous.assets").alias("previous_assets"),
        is_truncated.eqNullSafe(True).alias("looks_cut"),
    )


def active_holdings(assets_history: DataFrame) -> DataFrame:
    """Estimate distinct assets and items per snapshot day and over a trailing 30-day window.

    A single scan builds two HyperLogLog sketches per day. Only the sketches are replicated to
    the 30 windows containing that day. Duplicates and row order do not affect the estimates.
    """
    hll_entries = F.posexplode(
        F.array(encode_hll_entry("asset_id"), encode_hll_entry("item_id"))
    ).alias("kind", "mark")
    is_asset = F.col("kind") == 0
    is_item = F.col("kind") == 1
    daily_sketches_df = (
        assets_history.select(to_utc_date("last_updated").alias("day"), hll_entries)
        .groupBy("day", "kind", get_register_index("mark"))
        .agg(F.max("mark").alias("mark"), F.count("*").alias("rows"))
        .groupBy("day")
        .agg(
            F.sum(F.when(is_asset, F.col("rows"))).alias("history_rows"),
            F.collect_list(F.when(is_asset, F.col("mark"))).alias("assets"),
            F.collect_list(F.when(is_item, F.col("mark"))).alias("items"),
        )
    )
    is_snapshot_day = F.col("ahead") == 0
    kinds = ("assets", "items")

    def estimate_distinct_count(sketches: Column | str) -> Column:
        return estimate_cardinality(F.flatten(F.collect_list(sketches)))

    return (
        daily_sketches_df.withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), F.lit(29)))
        )
        .groupBy(F.date_add("day", "ahead").alias("snapshot_day"))
        .agg(
            F.max(F.when(is_snapshot_day, F.col("history_rows"))).alias("history_rows"),
            *(
                estimate_distinct_count(F.when(is_snapshot_day, F.col(kind))).alias(
                    f"{kind}_1d"
                )
                for kind in kinds
            ),
            *(estimate_distinct_count(kind).alias(f"{kind}_30d") for kind in kinds),
        )
        .filter(F.col("history_rows").isNotNull())
    )


def run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each loaded run and flag runs that appear truncated."""
    return run_deliveries(Histories.read(spark, data_dir))


def approx_active_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily and trailing 30-day distinct counts of held assets and items."""
    return active_holdings(ASSETS_HISTORY.read(spark, data_dir))
