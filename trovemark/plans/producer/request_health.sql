SELECT
    run_ts,
    attempt,
    CASE
        WHEN status_code IS NULL THEN 'timeout'
        WHEN status_code = 429 THEN 'throttled'
        WHEN status_code <> 200 THEN 'http_error'
        WHEN NOT readable THEN 'malformed'
        WHEN price_usd IS NOT NULL THEN 'priced'
        ELSE 'no_price'
    END AS outcome,
    count(*) AS responses,
    count(DISTINCT item_id) AS distinct_items,
    sum(elapsed_ms)::BIGINT AS total_ms,
    max(elapsed_ms) AS slowest_ms,
    count(*) / sum(count(*)) OVER (PARTITION BY run_ts) AS run_share
FROM ${read_prices}
GROUP BY run_ts, attempt, outcome
