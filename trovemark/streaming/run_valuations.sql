WITH events AS ${loaded_topic_events},
holdings AS (
    SELECT event_ts AS run_ts, asset_id, item_id, quantity
    FROM events
    WHERE target = 'assets_history'
    QUALIFY row_number() OVER (PARTITION BY run_ts, asset_id ORDER BY item_id DESC, quantity DESC) = 1
),
prices AS (
    SELECT fetched_at AS run_ts, item_id, max(price_usd) AS price_usd
    FROM ${usable_topic_prices}
    GROUP BY ALL
),
rates AS (
    WITH exchange_rates AS (SELECT *, event_ts AS "timestamp" FROM events)
    SELECT fetched_at AS run_ts, max(rate) AS usd_pln_rate
    FROM ${staged_rates}
    WHERE from_currency = 'USD' AND to_currency = 'PLN' AND rate > 0
    GROUP BY ALL
)
SELECT *, price_usd::DOUBLE * usd_pln_rate * quantity AS value_pln
FROM holdings
LEFT JOIN prices USING (run_ts, item_id)
LEFT JOIN rates USING (run_ts)
