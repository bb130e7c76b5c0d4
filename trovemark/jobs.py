"""Job registry, grouped by category. Each job takes a SparkSession first and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from trovemark.plans.daily_cycle import daily_cycle
from trovemark.plans.history import changes, compaction, retention, versions
from trovemark.plans.ingest import backfill, envelopes, topics
from trovemark.plans.learning import categories, estimates, forecast, segments
from trovemark.plans.marts import (
    build,
    catalogue,
    incremental,
    latest,
    publication,
    staging,
)
from trovemark.plans.monitoring import alarms, freshness, runs, traffic
from trovemark.plans.names import spellings
from trovemark.plans.portfolio import disposals, positions, purchases, risk, timeline
from trovemark.plans.prices import faults, market, rates, trends
from trovemark.plans.producer import audit, inventory, live, lookups, preflight, publish
from trovemark.plans.shared_history import shared_history_cycle
from trovemark.streaming import ingest as stream_ingest
from trovemark.streaming import latest as stream_latest
from trovemark.streaming import monitoring as stream_monitoring
from trovemark.streaming import portfolio as stream_portfolio
from trovemark.streaming import prices as stream_prices

Job = Callable[..., DataFrame]

JOBS_BY_CATEGORY: dict[str, list[Job]] = {
    "The whole day": [daily_cycle, shared_history_cycle],
    "Inventory and producer": [
        inventory.inventory_upsert,
        audit.inventory_audit_trail,
        preflight.inventory_preflight,
        inventory.duplicate_purchases,
        inventory.item_listing_urls,
        live.producer_live_lookups,
        lookups.price_lookup_outcomes,
        lookups.fx_lookup_outcomes,
        lookups.price_lookup_health,
        lookups.lookup_retry_list,
        publish.producer_daily_run,
        lookups.producer_run_summary,
    ],
    "Ingest": [
        envelopes.consumer_envelope_ingest,
        stream_ingest.consumer_stream_ingest,
        stream_ingest.broker_live_ingest,
        envelopes.envelope_strict_status,
        topics.ingest_quarantine,
        topics.topic_offset_audit,
        topics.event_schema_drift,
        backfill.history_backfill_merge,
    ],
    "Marts": [
        staging.stg_assets,
        staging.stg_prices,
        staging.stg_exchange_rates,
        latest.latest_prices,
        latest.latest_exchange_rates,
        build.dim_assets_build,
        incremental.dim_assets_incremental_merge,
        build.fct_portfolio_build,
        publication.mart_atomic_publish,
        build.mart_quality_tests,
        catalogue.model_catalog,
        build.portfolio_as_of,
    ],
    "History": [
        compaction.history_compaction,
        retention.history_retention_archive,
        versions.asset_version_history,
        changes.inventory_daily_changes,
        changes.inventory_dim_reconciliation,
        spellings.unpriced_name_matches,
        spellings.item_spelling_groups,
    ],
    "Portfolio": [
        positions.portfolio_rollup,
        positions.item_positions,
        positions.top_gainers_losers,
        positions.stale_valuations,
        timeline.asset_daily_valuation,
        timeline.portfolio_daily_value,
        timeline.value_change_attribution,
        timeline.time_weighted_return,
        purchases.money_weighted_return,
        purchases.converted_cost_pnl,
        purchases.channel_purchase_premium,
        disposals.closed_position_pnl,
        risk.portfolio_value_at_risk,
    ],
    "Prices": [
        rates.fx_rate_calendar,
        trends.price_weekly_bars,
        trends.price_daily_filled,
        trends.price_rolling_stats,
        trends.price_max_drawdown,
        faults.price_conflicts,
        faults.price_gap_streaks,
        faults.price_outliers,
        market.category_price_index,
        market.approx_price_distribution,
        market.item_market_beta,
        market.comoving_items,
    ],
    "Monitoring": [
        alarms.function_alarms,
        alarms.alarm_episodes,
        alarms.approx_duration_headroom,
        freshness.source_freshness,
        runs.run_completeness,
        runs.approx_active_holdings,
        traffic.approx_ingest_lag,
        traffic.approx_hot_topic_keys,
    ],
    "Learned estimates": [
        segments.price_behaviour_clusters,
        forecast.price_forecast,
        estimates.unpriced_item_estimates,
        categories.category_from_name,
    ],
    "Streams": [
        stream_portfolio.stream_portfolio_refresh,
        stream_portfolio.stream_run_valuation,
        stream_ingest.stream_replay_dedupe,
        stream_latest.stream_dim_assets,
        stream_latest.stream_latest_prices,
        stream_latest.stream_latest_exchange_rates,
        stream_prices.stream_price_daily_bars,
        stream_prices.stream_price_move_alerts,
        stream_monitoring.stream_function_alarms,
        stream_monitoring.stream_ingest_sessions,
    ],
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs
}
