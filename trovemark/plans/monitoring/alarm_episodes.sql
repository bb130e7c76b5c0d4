WITH islands AS (
    SELECT
        *,
        period_start - INTERVAL 300 SECOND
            * row_number() OVER (PARTITION BY function_name, metric ORDER BY period_start) AS island
    FROM ${alarm_breaches}
)
SELECT
    function_name,
    metric,
    min(period_start) AS raised_at,
    max(period_end) AS cleared_at,
    count(*) AS periods,
    max(observed) AS peak,
    sum(invocations)::BIGINT AS invocations
FROM islands
GROUP BY function_name, metric, island
