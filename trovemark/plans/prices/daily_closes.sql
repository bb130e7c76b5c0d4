SELECT item_id, fetched_at::DATE AS price_day, price_usd AS close_usd
FROM ${usable_prices}
QUALIFY row_number() OVER (
    PARTITION BY item_id, price_day ORDER BY fetched_at DESC, price_usd DESC
) = 1
