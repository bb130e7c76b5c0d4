WITH runs AS (
    SELECT
        last_updated AS run_ts,
        count(DISTINCT asset_id) AS assets,
        count(DISTINCT item_id) AS held_items,
        count(DISTINCT priced.item_id) AS priced_items
    FROM assets_history
    LEFT JOIN (SELECT DISTINCT item_id, fetched_at AS last_updated FROM ${usable_prices}) AS priced
        USING (item_id, last_updated)
    GROUP BY run_ts
)
SELECT
    *,
    run_ts IN (
        SELECT "timestamp" FROM exchange_rates WHERE from_currency = 'USD' AND to_currency = 'PLN'
    ) AS has_rate,
    lag(run_ts) OVER (ORDER BY run_ts) AS previous_run_ts,
    lag(assets) OVER (ORDER BY run_ts) AS previous_assets,
    coalesce(assets < 0.8 * previous_assets, false) AS looks_cut
FROM runs
