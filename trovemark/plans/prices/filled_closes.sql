WITH closes AS ${daily_closes},
last_day AS (SELECT max("timestamp")::DATE FROM prices_history),
days AS (
    SELECT
        item_id,
        unnest(generate_series(min(price_day), (FROM last_day), INTERVAL 1 DAY))::DATE AS price_day
    FROM closes
    GROUP BY item_id
)
SELECT days.*, close_usd, (days.price_day - closes.price_day)::INTEGER AS age_days
FROM days
ASOF JOIN closes ON days.item_id = closes.item_id AND days.price_day >= closes.price_day
