-- Decimal division is approximate in DuckDB, so the quotient is taken on whole billionths.
WITH converted AS (
    SELECT
        *,
        round(price_usd::DECIMAL(38, 9) * rate, 9) AS price_pln,
        price_pln - buy_price AS gain,
        (abs(gain) * 1000000000)::HUGEINT AS gain_units,
        (abs(nullif(buy_price, 0))::DECIMAL(38, 9) * 1000000000)::HUGEINT AS cost_units,
        sign(gain) * sign(buy_price) * ((gain_units * 2000000000 + cost_units) // (2 * cost_units))
            AS quotient_units
    FROM ${asset_dimension}
    LEFT JOIN ${newest_prices} USING (item_id)
    LEFT JOIN ${newest_rates} ON from_currency = 'USD' AND to_currency = 'PLN'
)
SELECT
    asset_sk,
    asset_id,
    item_id,
    buy_date,
    buy_price AS buy_price_pln,
    buy_currency,
    quantity,
    category,
    purchase_channel,
    price_usd AS current_price_usd,
    try_cast(round(price_pln, 2) AS DECIMAL(18, 2)) AS current_price_pln,
    price_fetched_at,
    rate AS usd_pln_rate,
    rate_fetched_at,
    try(round(price_usd::DECIMAL(38, 9) * quantity, 2)::DECIMAL(18, 2)) AS current_value_usd,
    try(round(price_pln * quantity, 2)::DECIMAL(18, 2)) AS current_value_pln,
    try_cast(round(gain, 2) AS DECIMAL(18, 2)) AS pnl_per_unit_pln,
    try(round(gain * quantity, 2)::DECIMAL(18, 2)) AS pnl_total_pln,
    try(round(quotient_units::DECIMAL(38, 0) * 0.0000001, 2)::DECIMAL(18, 2)) AS pnl_pct
FROM converted
