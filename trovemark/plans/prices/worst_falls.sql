WITH closes AS (
    SELECT *, max(close_usd) OVER (PARTITION BY item_id ORDER BY price_day) AS peak_usd
    FROM ${daily_closes}
),
troughs AS (
    SELECT
        item_id,
        price_day AS trough_day,
        close_usd AS trough_usd,
        peak_usd,
        (peak_usd::DECIMAL(38, 9) * 1000000000)::HUGEINT AS peak_units,
        peak_units - (close_usd::DECIMAL(38, 9) * 1000000000)::HUGEINT AS lost_units,
        (lost_units * 2000000000 + peak_units) // (2 * peak_units) AS fall_units
    FROM closes
    WHERE fall_units > 0
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY fall_units DESC, price_day) = 1
)
SELECT
    item_id,
    (coalesce(fall_units, 0)::INTEGER * 0.000000001)::DECIMAL(18, 9) AS max_drawdown,
    min(price_day) FILTER (close_usd = troughs.peak_usd) AS peak_day,
    troughs.peak_usd,
    trough_day,
    trough_usd,
    min(price_day) FILTER (price_day > trough_day AND close_usd >= troughs.peak_usd) AS recovery_day
FROM closes
LEFT JOIN troughs USING (item_id)
GROUP BY item_id, fall_units, troughs.peak_usd, trough_day, trough_usd
