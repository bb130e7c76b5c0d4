WITH prices AS (
    SELECT item_id, fetched_at, max(price_usd) AS price_usd FROM ${staged_prices} GROUP BY ALL
),
rates AS (
    SELECT fetched_at, max(rate) AS rate
    FROM ${staged_rates}
    WHERE from_currency = 'USD' AND to_currency = 'PLN'
    GROUP BY ALL
),
marked AS (
    SELECT held.*, price_usd, rate, round(price_usd::DECIMAL(38, 9) * rate, 9) AS price_pln
    FROM ${daily_holdings} AS held
    ASOF LEFT JOIN prices
        ON held.item_id = prices.item_id AND (held_on + 1)::TIMESTAMP > prices.fetched_at
    ASOF LEFT JOIN rates ON (held_on + 1)::TIMESTAMP > rates.fetched_at
)
SELECT
    held_on AS valuation_day,
    asset_id,
    item_id,
    quantity,
    buy_price AS buy_price_pln,
    price_usd AS current_price_usd,
    rate AS usd_pln_rate,
    try(round(price_pln * quantity, 2)::DECIMAL(18, 2)) AS current_value_pln,
    try(round((price_pln - buy_price) * quantity, 2)::DECIMAL(18, 2)) AS pnl_total_pln
FROM marked
