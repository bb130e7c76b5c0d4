SELECT
    asset.asset_id,
    asset.item_id,
    asset.buy_date,
    valuation_day AS last_held_day,
    (valuation_day - asset.buy_date)::INTEGER AS days_held,
    asset.quantity,
    current_value_pln AS exit_value_pln,
    pnl_total_pln AS realised_pnl_pln
FROM ${asset_dimension} AS asset
JOIN ${daily_valuations} AS valued
    ON valued.asset_id = asset.asset_id AND valuation_day = asset.last_updated::DATE
WHERE asset.asset_id NOT IN (SELECT asset_id FROM inventory)
