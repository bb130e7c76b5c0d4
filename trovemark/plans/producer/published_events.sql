WITH run AS (SELECT max(run_ts) FROM price_responses),
events AS (
    SELECT
        'db-inventory-events' AS topic,
        item_id AS event_key,
        asset_id,
        item_id,
        buy_date,
        coalesce(buy_price, 0)::VARCHAR::DOUBLE AS buy_price,
        coalesce(buy_currency, 'PLN') AS buy_currency,
        trunc(coalesce(quantity, 1))::BIGINT AS quantity,
        coalesce(category, 'Skin') AS category,
        coalesce(purchase_channel, 'Unknown') AS purchase_channel
    FROM inventory
    WHERE item_id IS NOT NULL
    UNION ALL BY NAME
    SELECT 'market-price-events' AS topic, item_id AS event_key, item_id, price_usd
    FROM inventory
    JOIN ${price_outcomes} USING (asset_id, item_id)
    WHERE run_ts = (FROM run) AND price_usd IS NOT NULL
    UNION ALL BY NAME
    SELECT
        'exchange-rate-events' AS topic,
        'USD_PLN' AS event_key,
        'USD' AS from_currency,
        'PLN' AS to_currency,
        rate,
        'NBP' AS source
    FROM ${rate_outcomes}
    WHERE run_ts = (FROM run) AND currency = 'USD' AND rate IS NOT NULL AND EXISTS (FROM inventory)
)
SELECT *, (FROM run) AS event_ts FROM events WHERE (FROM run) IS NOT NULL
