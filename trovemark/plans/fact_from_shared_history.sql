WITH new_events AS (FROM ${loaded_envelope_events} UNION ALL BY NAME FROM ${loaded_topic_events}),
stored AS (
    SELECT DISTINCT
        target, asset_id, item_id, buy_date, buy_price, buy_currency, quantity, category,
        purchase_channel, price_usd, from_currency, to_currency, rate, source,
        coalesce(event_ts, last_updated, "timestamp") AS stamp
    FROM (
        FROM new_events
        UNION ALL BY NAME SELECT *, 'assets_history' AS target FROM assets_history
        UNION ALL BY NAME SELECT *, 'prices_history' AS target FROM prices_history
        UNION ALL BY NAME SELECT *, 'exchange_rates' AS target FROM exchange_rates
    )
)
SELECT
    fact.*,
    (SELECT count(*) FROM stored WHERE target = 'assets_history' AND asset_id = fact.asset_id)
        AS asset_rows,
    (SELECT count(*) FROM stored WHERE target = 'prices_history' AND item_id = fact.item_id)
        AS price_rows,
    (SELECT count(*) FROM stored WHERE from_currency = 'USD' AND to_currency = 'PLN') AS rate_rows
FROM ${fact_with_new_events} AS fact
