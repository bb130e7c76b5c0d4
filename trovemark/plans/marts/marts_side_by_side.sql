SELECT
    asset_id, dim.asset_sk, last_updated, fact.item_id, fact.quantity, current_price_usd,
    price_fetched_at, usd_pln_rate, rate_fetched_at, current_value_pln, pnl_total_pln
FROM ${asset_dimension} AS dim JOIN ${portfolio_fact} AS fact USING (asset_id)
