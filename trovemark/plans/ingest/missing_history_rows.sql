SELECT * EXCLUDE (topic, partition_no, offset_no) FROM ${loaded_topic_events}
EXCEPT
SELECT
    target, asset_id, item_id, buy_date, buy_price, buy_currency, quantity, category,
    purchase_channel, price_usd, from_currency, to_currency, rate, source,
    coalesce(last_updated, "timestamp")
FROM (
    SELECT 'assets_history' AS target, * FROM assets_history
    UNION ALL BY NAME
    SELECT 'prices_history' AS target, * FROM prices_history
    UNION ALL BY NAME
    SELECT 'exchange_rates' AS target, * FROM exchange_rates
)
