SELECT
    item_id,
    date_trunc('week', fetched_at)::DATE AS week_start,
    arg_min(quote, fetched_at) AS open_usd,
    max(quote) AS high_usd,
    min(quote) AS low_usd,
    arg_max(quote, fetched_at) AS close_usd,
    avg(quote) AS mean_usd,
    count(*) AS quotes
FROM (SELECT item_id, fetched_at, max(price_usd) AS quote FROM ${usable_prices} GROUP BY ALL)
GROUP BY item_id, week_start
