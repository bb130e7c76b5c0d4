WITH valuations AS (
    SELECT *, dense_rank() OVER (ORDER BY valuation_day) AS day_no FROM ${daily_valuations}
),
carried AS (
    SELECT
        later.valuation_day,
        earlier.current_value_pln AS old_value,
        later.current_price_usd::DECIMAL(38, 9) AS price,
        try(round(round(price * earlier.usd_pln_rate, 9) * earlier.quantity, 2)::DECIMAL(18, 2))
            ::DECIMAL(28, 2) AS repriced,
        try(round(round(price * later.usd_pln_rate, 9) * earlier.quantity, 2)::DECIMAL(18, 2))
            AS reconverted
    FROM valuations AS earlier
    JOIN valuations AS later
        ON earlier.asset_id = later.asset_id
        AND earlier.item_id = later.item_id
        AND earlier.day_no + 1 = later.day_no
    WHERE earlier.current_value_pln IS NOT NULL AND later.current_value_pln IS NOT NULL
)
SELECT
    valuation_day,
    count(old_value) AS carried_assets,
    change_pln,
    coalesce(sum(repriced - old_value), 0)::DECIMAL(28, 2) AS price_effect_pln,
    coalesce(sum(reconverted - repriced), 0)::DECIMAL(28, 2) AS rate_effect_pln,
    (change_pln - price_effect_pln - rate_effect_pln)::DECIMAL(28, 2) AS holdings_effect_pln
FROM ${daily_totals}
LEFT JOIN carried USING (valuation_day)
WHERE change_pln IS NOT NULL
GROUP BY valuation_day, change_pln
