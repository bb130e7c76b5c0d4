SELECT
    item_id,
    min(price_day) AS gap_start,
    max(price_day) AS gap_end,
    count(*)::INTEGER AS gap_days,
    gap_end = (SELECT max("timestamp")::DATE FROM prices_history) AS is_open
FROM ${filled_closes}
WHERE age_days > 0
GROUP BY item_id, price_day - age_days
HAVING count(*) >= 2
