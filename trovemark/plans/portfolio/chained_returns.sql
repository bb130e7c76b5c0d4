WITH valued AS (
    SELECT *, dense_rank() OVER (ORDER BY valuation_day) AS day_no FROM ${daily_valuations}
),
revalued AS (
    SELECT
        later.valuation_day,
        earlier.current_value_pln AS opening,
        try(
            round(
                round(later.current_price_usd::DECIMAL(38, 9) * later.usd_pln_rate, 9)
                    * earlier.quantity,
                2
            )::DECIMAL(18, 2)
        ) AS closing,
        opening > 0 AND closing > 0 AND later.current_value_pln IS NOT NULL AS counts
    FROM valued AS later
    LEFT JOIN valued AS earlier
        ON earlier.day_no = later.day_no - 1
        AND earlier.asset_id = later.asset_id
        AND earlier.item_id = later.item_id
),
days AS (
    SELECT
        valuation_day,
        coalesce(sum(opening) FILTER (counts), 0)::DECIMAL(28, 2) AS opening_pln,
        coalesce(sum(closing) FILTER (counts), 0)::DECIMAL(28, 2) AS closing_pln,
        coalesce(closing_pln::DOUBLE / nullif(opening_pln, 0)::DOUBLE, 1) AS daily_factor
    FROM revalued
    GROUP BY valuation_day
)
SELECT *, 100 * product(daily_factor) OVER (ORDER BY valuation_day) AS index_level FROM days
