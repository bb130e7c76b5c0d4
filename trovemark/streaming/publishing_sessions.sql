WITH spaced AS (
    SELECT
        *,
        appended_at > lag(appended_at) OVER (PARTITION BY topic ORDER BY appended_at)
            + INTERVAL 300 SECOND AS begins
    FROM ${distinct_records}
),
numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY topic ORDER BY appended_at) AS session_no
    FROM spaced
)
SELECT
    topic,
    min(appended_at) AS first_at,
    max(appended_at) AS last_at,
    count(*) AS record_count,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM numbered
GROUP BY topic, session_no
