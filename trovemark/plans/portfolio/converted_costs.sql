WITH assets AS (
    SELECT *, coalesce(trim(buy_currency, ' '), 'PLN') AS cost_currency FROM ${portfolio_fact}
),
rated AS (
    SELECT assets.*, if(cost_currency = 'PLN', 1, rate)::DECIMAL(18, 9) AS purchase_rate
    FROM assets
    LEFT JOIN ${staged_rates}
        ON from_currency = cost_currency AND to_currency = 'PLN' AND fetched_at::DATE <= buy_date
    QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY fetched_at DESC, rate DESC) = 1
)
SELECT
    asset_id,
    cost_currency,
    purchase_rate,
    try(round(round(buy_price_pln::DECIMAL(38, 9) * purchase_rate, 9) * quantity, 2)::DECIMAL(18, 2))
        AS cost_pln,
    current_value_pln,
    try_cast(current_value_pln::DECIMAL(28, 2) - cost_pln AS DECIMAL(18, 2)) AS converted_pnl_pln
FROM rated
