WITH runs AS (
    SELECT
        item_id,
        run_ts,
        bool_or(price_usd IS NOT NULL) AS priced,
        bool_or(coalesce(status_code = 200, false) AND readable) AS answered
    FROM ${read_prices}
    GROUP BY item_id, run_ts
)
SELECT
    item_id,
    any_value(assets) AS assets,
    max(run_ts) AS last_tried_at,
    max(run_ts) FILTER (priced) AS last_priced_at,
    count(*) FILTER (NOT priced) AS failed_runs,
    NOT arg_max(answered, run_ts) AS worth_retrying
FROM runs
JOIN (SELECT item_id, count(*) AS assets FROM inventory GROUP BY item_id) USING (item_id)
GROUP BY item_id
HAVING NOT arg_max(priced, run_ts)
