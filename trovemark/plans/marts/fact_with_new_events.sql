-- The fact over the histories extended by the rows of a table "new_events".
WITH more_assets AS (
    SELECT * FROM assets_history
    UNION ALL
    SELECT
        asset_id, item_id, buy_date, buy_price, buy_currency, quantity, category, purchase_channel,
        event_ts
    FROM new_events
    WHERE target = 'assets_history'
),
more_prices AS (
    SELECT * FROM prices_history
    UNION ALL
    SELECT item_id, price_usd, event_ts FROM new_events WHERE target = 'prices_history'
),
more_rates AS (
    SELECT * FROM exchange_rates
    UNION ALL
    SELECT from_currency, to_currency, rate, source, event_ts
    FROM new_events
    WHERE target = 'exchange_rates'
)
SELECT * FROM (
    WITH assets_history AS (FROM more_assets),
    prices_history AS (FROM more_prices),
    exchange_rates AS (FROM more_rates)
    SELECT * FROM ${portfolio_fact}
)
