WITH assets AS (
    SELECT *, current_value_pln IS NOT NULL AND pnl_total_pln IS NOT NULL AS valued
    FROM ${portfolio_fact}
)
SELECT
    ['both', 'category', 'channel', 'total'][grouping(category, purchase_channel) + 1] AS grouped_by,
    category,
    purchase_channel,
    count(*) AS assets,
    count(*) FILTER (valued) AS valued_assets,
    coalesce(sum(current_value_pln) FILTER (valued), 0)::DECIMAL(28, 2) AS value_pln,
    (value_pln - coalesce(sum(pnl_total_pln) FILTER (valued), 0))::DECIMAL(28, 2) AS cost_pln,
    (value_pln - cost_pln)::DECIMAL(28, 2) AS pnl_pln,
    100 * pnl_pln / nullif(cost_pln, 0) AS return_pct
FROM assets
GROUP BY CUBE (category, purchase_channel)
