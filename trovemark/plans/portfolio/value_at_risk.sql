WITH holdings AS (SELECT * FROM ${portfolio_fact} WHERE current_value_pln > 0),
moves AS ${daily_returns},
days AS (SELECT coalesce(list(DISTINCT price_day), [NULL]) FROM moves),
scenarios AS (
    SELECT
        category,
        price_day,
        sum(current_value_pln)::DECIMAL(28, 2) AS exposure_pln,
        sum(current_value_pln * coalesce(growth - 1, 0)) AS result
    FROM (SELECT category, item_id, current_value_pln, unnest((FROM days)) AS price_day FROM holdings)
    LEFT JOIN moves USING (item_id, price_day)
    GROUP BY category, price_day
),
ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY category ORDER BY result)
            <= ceil(count(price_day) OVER (PARTITION BY category) / 20) AS in_tail
    FROM scenarios
)
SELECT
    category,
    exposure_pln,
    count(price_day) AS observed_days,
    -max(result) FILTER (in_tail) AS var_pln,
    -avg(result) FILTER (in_tail) AS shortfall_pln
FROM ranked
GROUP BY category, exposure_pln
