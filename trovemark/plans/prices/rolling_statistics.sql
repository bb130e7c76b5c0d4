WITH closes AS ${daily_closes},
moves AS (
    SELECT today.*, ln(today.close_usd / yesterday.close_usd) AS log_return
    FROM closes AS today
    LEFT JOIN closes AS yesterday
        ON today.item_id = yesterday.item_id AND today.price_day = yesterday.price_day + 1
)
SELECT
    item_id,
    price_day,
    close_usd,
    avg(close_usd) OVER last_7 AS mean_7d,
    avg(close_usd) OVER last_30 AS mean_30d,
    (count(log_return) OVER last_30)::INTEGER AS returns_30d,
    stddev_samp(log_return) OVER last_30 AS volatility_30d
FROM moves
WINDOW
    last_7 AS (PARTITION BY item_id ORDER BY price_day RANGE INTERVAL 6 DAY PRECEDING),
    last_30 AS (PARTITION BY item_id ORDER BY price_day RANGE INTERVAL 29 DAY PRECEDING)
