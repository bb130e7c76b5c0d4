SELECT
    run_ts,
    asset_id,
    item_id,
    first(price_usd ORDER BY attempt, response_id) FILTER (price_usd IS NOT NULL) AS price_usd,
    min(attempt) FILTER (price_usd IS NOT NULL) AS winning_attempt,
    count(*) AS responses
FROM ${read_prices}
GROUP BY run_ts, asset_id, item_id
