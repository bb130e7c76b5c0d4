SELECT
    valuation_day,
    count(*) AS assets,
    count(current_value_pln) AS valued_assets,
    coalesce(sum(current_value_pln), 0)::DECIMAL(28, 2) AS value_pln,
    coalesce(sum(pnl_total_pln), 0)::DECIMAL(28, 2) AS pnl_pln,
    (value_pln - lag(value_pln) OVER (ORDER BY valuation_day))::DECIMAL(28, 2) AS change_pln,
    max(value_pln) OVER (ORDER BY valuation_day) AS peak_value_pln
FROM ${daily_valuations}
GROUP BY valuation_day
