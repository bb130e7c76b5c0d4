"""Map each job to the reference SQL query that defines its expected output."""

from __future__ import annotations

import pyarrow as pa

from tests.support import run_query
from trovemark.sql_definitions import load_sql_definition

REFERENCE_QUERIES = {
    "inventory_upsert": "inventory_after_puts",
    "producer_daily_run": "published_events",
    "consumer_envelope_ingest": "loaded_envelope_events",
    "consumer_stream_ingest": "loaded_topic_events",
    "dim_assets_build": "asset_dimension",
    "fct_portfolio_build": "portfolio_fact",
    "mart_quality_tests": "mart_test_report",
    "function_alarms": "alarm_breaches",
    "daily_cycle": "fact_after_daily_cycle",
    "stg_assets": "staged_assets",
    "stg_prices": "staged_prices",
    "stg_exchange_rates": "staged_rates",
    "latest_prices": "newest_prices",
    "latest_exchange_rates": "newest_rates",
    "price_lookup_outcomes": "price_outcomes",
    "fx_lookup_outcomes": "rate_outcomes",
    "fx_rate_calendar": "rate_calendar",
    "producer_run_summary": "run_summaries",
    "item_listing_urls": "listing_urls",
    "envelope_strict_status": "strict_statuses",
    "ingest_quarantine": "rejected_records",
    "topic_offset_audit": "offset_audit",
    "history_backfill_merge": "missing_history_rows",
    "history_compaction": "compaction_counts",
    "dim_assets_incremental_merge": "merged_dimension",
    "asset_version_history": "asset_versions",
    "inventory_daily_changes": "daily_changes",
    "inventory_dim_reconciliation": "inventory_reconciliation",
    "duplicate_purchases": "same_day_purchases",
    "run_completeness": "run_deliveries",
    "stale_valuations": "doubtful_valuations",
    "price_conflicts": "conflicting_quotes",
    "price_gap_streaks": "unpriced_stretches",
    "price_outliers": "outlying_closes",
    "price_lookup_health": "request_health",
    "alarm_episodes": "alarm_episodes",
    "portfolio_rollup": "totals_by_group",
    "item_positions": "ranked_positions",
    "top_gainers_losers": "leaders",
    "portfolio_as_of": "fact_at_last_month_close",
    "asset_daily_valuation": "daily_valuations",
    "portfolio_daily_value": "daily_totals",
    "value_change_attribution": "attributed_changes",
    "converted_cost_pnl": "converted_costs",
    "channel_purchase_premium": "purchase_premiums",
    "portfolio_value_at_risk": "value_at_risk",
    "price_weekly_bars": "weekly_bars",
    "price_daily_filled": "filled_closes",
    "price_rolling_stats": "rolling_statistics",
    "price_max_drawdown": "worst_falls",
    "category_price_index": "category_indices",
    "item_market_beta": "market_betas",
    "stream_portfolio_refresh": "fact_after_topics",
    "stream_replay_dedupe": "distinct_records",
    "stream_latest_prices": "newest_topic_prices",
    "stream_dim_assets": "newest_topic_assets",
    "stream_latest_exchange_rates": "newest_topic_rates",
    "stream_function_alarms": "alarm_breaches",
    "stream_price_daily_bars": "daily_bars",
    "stream_price_move_alerts": "sharp_moves",
    "stream_run_valuation": "run_valuations",
    "stream_ingest_sessions": "publishing_sessions",
    "shared_history_cycle": "fact_from_shared_history",
    "mart_atomic_publish": "last_two_builds",
    "history_retention_archive": "retention_counts",
    "inventory_audit_trail": "changes_by_put",
    "inventory_preflight": "entry_findings",
    "closed_position_pnl": "exit_values",
    "time_weighted_return": "chained_returns",
    "lookup_retry_list": "failed_items",
    "event_schema_drift": "unloaded_fields",
}


def run_reference_query(job: str, folder: str) -> pa.Table:
    """Run the job's reference query in DuckDB against the tables in ``folder``."""
    return run_query(folder, load_sql_definition(REFERENCE_QUERIES[job]))
