SELECT
    item_id,
    fetched_at AS event_ts,
    quote AS price_usd,
    lag(fetched_at) OVER in_order AS previous_ts,
    lag(quote) OVER in_order AS previous_usd,
    if(quote > previous_usd, 'up', 'down') AS direction
FROM (SELECT item_id, fetched_at, max(price_usd) AS quote FROM ${usable_topic_prices} GROUP BY ALL)
WINDOW in_order AS (PARTITION BY item_id ORDER BY fetched_at)
QUALIFY abs(quote - previous_usd)::DECIMAL(38, 9) * 10 >= previous_usd
