SELECT
    run_ts,
    count(*) AS inventory_events_sent,
    count(price_usd) AS price_events_sent,
    count(*) - count(price_usd) AS prices_skipped,
    any_value(rate) AS exchange_rate_usd_pln
FROM ${price_outcomes}
LEFT JOIN (SELECT run_ts, rate FROM ${rate_outcomes} WHERE currency = 'USD') USING (run_ts)
GROUP BY run_ts
