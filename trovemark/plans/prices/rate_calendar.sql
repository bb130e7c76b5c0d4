WITH rates AS (
    SELECT from_currency, to_currency, fetched_at, max(rate) AS rate FROM ${staged_rates} GROUP BY ALL
),
span AS (
    SELECT generate_series(min(fetched_at)::DATE, max(fetched_at)::DATE, INTERVAL 1 DAY) FROM rates
),
days AS (
    SELECT from_currency, to_currency, unnest((FROM span))::DATE AS rate_day
    FROM (SELECT DISTINCT from_currency, to_currency FROM rates)
)
SELECT days.*, rate, fetched_at AS rate_fetched_at, (rate_day - fetched_at::DATE)::INTEGER AS age_days
FROM days
ASOF LEFT JOIN rates
    ON days.from_currency = rates.from_currency
    AND days.to_currency = rates.to_currency
    AND (rate_day + 1)::TIMESTAMP > fetched_at
