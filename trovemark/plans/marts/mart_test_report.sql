WITH dimension AS ${asset_dimension},
fact AS ${portfolio_fact},
tested (model, column_name, test_name, rows_tested, failures) AS (
    SELECT 'dim_assets', 'asset_sk', 'unique', (SELECT count(*) FROM dimension), count(asset_sk)
    FROM (SELECT asset_sk FROM dimension GROUP BY asset_sk HAVING count(*) > 1)
    UNION ALL
    SELECT 'dim_assets', 'asset_sk', 'not_null', count(*), count(*) - count(asset_sk) FROM dimension
    UNION ALL
    SELECT 'dim_assets', 'asset_id', 'not_null', count(*), count(*) - count(asset_id) FROM dimension
    UNION ALL
    SELECT 'dim_assets', 'item_id', 'not_null', count(*), count(*) - count(item_id) FROM dimension
    UNION ALL
    SELECT 'fct_portfolio', 'asset_sk', 'unique', (SELECT count(*) FROM fact), count(asset_sk)
    FROM (SELECT asset_sk FROM fact GROUP BY asset_sk HAVING count(*) > 1)
    UNION ALL
    SELECT 'fct_portfolio', 'asset_sk', 'not_null', count(*), count(*) - count(asset_sk) FROM fact
    UNION ALL
    SELECT
        'fct_portfolio', 'current_price_usd', 'not_null', count(*),
        count(*) - count(current_price_usd)
    FROM fact
    UNION ALL
    SELECT 'fct_portfolio', 'usd_pln_rate', 'not_null', count(*), count(*) - count(usd_pln_rate)
    FROM fact
)
SELECT *, failures = 0 AS passed FROM tested
