WITH periods AS (
    SELECT
        function_name,
        time_bucket(INTERVAL 300 SECOND, ts) AS period_start,
        sum(errors)::DOUBLE AS errors,
        max(duration_ms) FILTER (NOT isnan(duration_ms)) AS duration,
        count(*) AS invocations
    FROM (SELECT DISTINCT ON (invocation_id) * FROM run_log)
    WHERE function_name IN ('producer', 'consumer')
    GROUP BY function_name, period_start
)
SELECT
    function_name,
    metric,
    period_start,
    period_start + INTERVAL 300 SECOND AS period_end,
    observed,
    CASE WHEN metric = 'errors' THEN 1 WHEN function_name = 'producer' THEN 48000 ELSE 24000 END
        ::DOUBLE AS threshold,
    invocations
FROM periods UNPIVOT (observed FOR metric IN (errors, duration))
WHERE observed >= threshold
