SELECT
    item_id,
    count(*) AS return_days,
    covar_pop(log_return, market) / nullif(var_pop(market), 0) AS beta,
    if(var_pop(market) > 0 AND var_pop(log_return) > 0, corr(log_return, market), NULL)
        AS correlation
FROM (SELECT *, avg(log_return) OVER (PARTITION BY price_day) AS market FROM ${daily_returns})
GROUP BY item_id
HAVING count(*) >= 20
