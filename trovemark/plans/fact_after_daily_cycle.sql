WITH new_events AS (
    SELECT
        * REPLACE (try_cast(buy_date AS DATE) AS buy_date),
        CASE topic
            WHEN 'db-inventory-events' THEN 'assets_history'
            WHEN 'market-price-events' THEN 'prices_history'
            ELSE 'exchange_rates'
        END AS target
    FROM ${published_events}
    WHERE asset_id IS DISTINCT FROM ''
        AND buy_date IS NOT DISTINCT FROM strftime(try_cast(buy_date AS DATE), '%Y-%m-%d')
)
SELECT * FROM ${fact_with_new_events}
