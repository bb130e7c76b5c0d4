WITH closes AS ${daily_closes}
SELECT
    today.item_id,
    today.price_day,
    today.close_usd / yesterday.close_usd AS growth,
    ln(growth) AS log_return
FROM closes AS today
JOIN closes AS yesterday
    ON today.item_id = yesterday.item_id AND today.price_day = yesterday.price_day + 1
