WITH cutoff AS (SELECT date_trunc('month', max(last_updated)) FROM assets_history),
early_assets AS (SELECT * FROM assets_history WHERE last_updated < (FROM cutoff)),
early_prices AS (SELECT * FROM prices_history WHERE "timestamp" < (FROM cutoff)),
early_rates AS (SELECT * FROM exchange_rates WHERE "timestamp" < (FROM cutoff))
SELECT * FROM (
    WITH assets_history AS (FROM early_assets),
    prices_history AS (FROM early_prices),
    exchange_rates AS (FROM early_rates)
    SELECT * FROM ${portfolio_fact}
)
