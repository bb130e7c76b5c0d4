WITH uses AS (
    SELECT DISTINCT
        topic, partition_no, offset_no, target, appended_at,
        unnest(json_keys(if(reason IS NULL, payload, NULL))) AS payload_field
    FROM ${judged_topic_records}
)
SELECT
    target,
    payload_field,
    count(*) AS event_count,
    min(appended_at) AS first_seen,
    max(appended_at) AS last_seen
FROM uses
WHERE payload_field <> 'timestamp' AND NOT CASE target
    WHEN 'prices_history' THEN payload_field IN ('item_id', 'price_usd')
    WHEN 'exchange_rates' THEN payload_field IN ('from_currency', 'to_currency', 'rate', 'source')
    ELSE payload_field IN (
        'asset_id', 'item_id', 'buy_date', 'buy_price', 'buy_currency', 'quantity', 'category',
        'purchase_channel'
    )
END
GROUP BY target, payload_field
