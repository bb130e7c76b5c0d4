SELECT from_currency, to_currency, rate, fetched_at AS rate_fetched_at
FROM ${staged_rates}
QUALIFY row_number() OVER (
    PARTITION BY from_currency, to_currency ORDER BY fetched_at DESC, rate DESC
) = 1
