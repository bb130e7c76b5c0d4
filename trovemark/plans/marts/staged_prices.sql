SELECT item_id, try_cast(price_usd::VARCHAR AS DECIMAL(18, 9)) AS price_usd, "timestamp" AS fetched_at
FROM prices_history
