SELECT
    item_id,
    fetched_at::DATE AS price_day,
    count(*) AS price_events,
    min(price_usd) AS low_usd,
    max(price_usd) AS high_usd,
    avg(price_usd) AS mean_usd,
    first(price_usd ORDER BY fetched_at DESC, price_usd DESC) AS close_usd
FROM ${usable_topic_prices}
GROUP BY item_id, price_day
