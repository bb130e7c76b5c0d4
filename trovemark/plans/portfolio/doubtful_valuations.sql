WITH fallbacks AS (
    SELECT item_id, price_usd AS fallback_price_usd, fetched_at AS fallback_fetched_at
    FROM ${usable_prices}
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY fetched_at DESC, price_usd DESC) = 1
),
judged AS (
    SELECT
        asset_id,
        item_id,
        CASE
            WHEN price_fetched_at IS NULL THEN 'never_priced'
            WHEN coalesce(price_usd, 0) <= 0 THEN 'bad_price'
            WHEN price_fetched_at < max(last_updated) OVER () - INTERVAL 48 HOUR THEN 'stale'
        END AS problem,
        price_fetched_at
    FROM ${asset_dimension}
    LEFT JOIN ${newest_prices} USING (item_id)
)
SELECT * FROM judged LEFT JOIN fallbacks USING (item_id) WHERE problem IS NOT NULL
