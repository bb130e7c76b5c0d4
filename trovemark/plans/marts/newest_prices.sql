SELECT item_id, price_usd, fetched_at AS price_fetched_at
FROM ${staged_prices}
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY fetched_at DESC, price_usd DESC) = 1
