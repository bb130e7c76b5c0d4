WITH rates AS (
    SELECT fetched_at, max(rate) AS rate
    FROM ${staged_rates}
    WHERE from_currency = 'USD' AND to_currency = 'PLN' AND rate > 0
    GROUP BY ALL
)
SELECT
    purchase_channel,
    date_trunc('month', buy_date)::DATE AS buy_month,
    count(*) AS purchases,
    sum(buy_price::DOUBLE * quantity) AS paid_pln,
    sum(close_usd::DOUBLE * rate * quantity) AS market_pln,
    paid_pln / market_pln AS paid_ratio
FROM ${asset_dimension} AS assets
ASOF JOIN ${daily_closes} AS closes ON assets.item_id = closes.item_id AND buy_date >= price_day
ASOF JOIN rates ON (buy_date + 1)::TIMESTAMP > fetched_at
WHERE buy_currency = 'PLN' AND buy_price > 0 AND quantity > 0 AND buy_date - price_day <= 7
GROUP BY purchase_channel, buy_month
