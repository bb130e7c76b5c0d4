SELECT
    category,
    price_day,
    count(*) AS priced_items,
    exp(avg(log_return)) AS daily_factor,
    100 * product(daily_factor) OVER (PARTITION BY category ORDER BY price_day) AS index_level
FROM ${daily_returns}
JOIN (SELECT DISTINCT item_id, category FROM ${asset_dimension}) USING (item_id)
WHERE category IS NOT NULL
GROUP BY category, price_day
