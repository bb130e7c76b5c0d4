SELECT
    from_currency,
    to_currency,
    try_cast(rate::VARCHAR AS DECIMAL(18, 9)) AS rate,
    source AS rate_source,
    "timestamp" AS fetched_at
FROM exchange_rates
