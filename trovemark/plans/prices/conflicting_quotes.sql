SELECT
    item_id,
    fetched_at,
    sum(copies)::BIGINT AS quotes,
    count(*) AS distinct_prices,
    min(price_usd) AS low_usd,
    max(price_usd) AS high_usd,
    first(price_usd ORDER BY copies DESC, price_usd DESC) AS usual_usd
FROM (SELECT *, count(*) AS copies FROM ${usable_prices} GROUP BY ALL)
GROUP BY item_id, fetched_at
HAVING count(*) > 1
