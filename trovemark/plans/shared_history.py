"""Run both consumers, compaction and the mart build against a shared history store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemark.operators.joins import lookup
from trovemark.plans.history.compaction import compact_in_place, history_compaction
from trovemark.plans.ingest.envelopes import consumer_envelope_ingest
from trovemark.plans.marts.build import build_marts
from trovemark.plans.marts.latest import is_valuation_pair
from trovemark.runtime import output_folder
from trovemark.sources.sinks import append_batch, list_completed_batches
from trovemark.sources.tables import Histories
from trovemark.streaming.ingest import consumer_stream_ingest

TAKEOVER_REPORT = "takeover_report"


def with_row_counts(fact: DataFrame, histories: Histories) -> DataFrame:
    """Add the asset, price and exchange rate history row counts to the fact table."""
    count_specs = {
        "asset_rows": (histories.assets, "asset_id"),
        "price_rows": (histories.prices, "item_id"),
    }
    for count_col, (df, join_key) in count_specs.items():
        fact = lookup(
            fact, df.groupBy(join_key).agg(F.count("*").alias(count_col)), [join_key]
        )
    rate_count = (
        histories.rates.filter(is_valuation_pair()).select(F.count("*")).scalar()
    )
    return fact.fillna(0, list(count_specs)).withColumn("rate_rows", rate_count)


def shared_history_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest new envelopes and records into the history tables, compact them and build the marts.

    The first run bootstraps the store in ``output_dir`` from the history tables in ``data_dir``.
    Each stage tracks its own progress, so the cycle is idempotent and can restart at any point.
    """
    store_dir = output_folder(spark, data_dir, output_dir)
    if not list_completed_batches(spark, store_dir, TAKEOVER_REPORT):
        append_batch(
            history_compaction(spark, data_dir, store_dir),
            store_dir,
            TAKEOVER_REPORT,
            "first",
        )
    consumer_envelope_ingest(spark, data_dir, store_dir)
    consumer_stream_ingest(spark, data_dir, store_dir)
    compact_in_place(spark, store_dir)
    histories = Histories.read(spark, store_dir)
    return with_row_counts(build_marts(histories, store_dir, strict).fact, histories)
