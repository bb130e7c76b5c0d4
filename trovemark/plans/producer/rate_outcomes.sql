WITH yielded AS (
    SELECT
        *,
        try_cast(CASE WHEN json_valid(body) THEN body ->> '$.rates[0].mid' END AS DOUBLE) AS rate
    FROM fx_responses
    WHERE status_code = 200 AND isfinite(rate)
    QUALIFY row_number() OVER (
        PARTITION BY run_ts, currency ORDER BY attempt, endpoint <> 'today', response_id
    ) = 1
)
SELECT run_ts, currency, rate, attempt AS winning_attempt, endpoint = 'last' AS used_fallback
FROM (SELECT DISTINCT run_ts, currency FROM fx_responses)
LEFT JOIN yielded USING (run_ts, currency)
