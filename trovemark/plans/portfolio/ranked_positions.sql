WITH positions AS (
    SELECT
        item_id,
        count(*) AS lots,
        try_cast(sum(quantity) AS BIGINT) AS units,
        sum(buy_price_pln::DOUBLE * quantity) / sum(quantity) FILTER (buy_price_pln IS NOT NULL)
            AS average_cost_pln,
        coalesce(sum(current_value_pln) FILTER (current_value_pln > 0), 0)::DECIMAL(28, 2)
            AS value_pln
    FROM ${portfolio_fact}
    WHERE quantity > 0
    GROUP BY item_id
)
SELECT
    *,
    row_number() OVER by_value AS value_rank,
    value_pln / nullif(sum(value_pln) OVER (), 0) AS value_share,
    sum(value_pln) OVER by_value / nullif(sum(value_pln) OVER (), 0) AS cumulative_share
FROM positions
WINDOW by_value AS (ORDER BY value_pln DESC, item_id)
