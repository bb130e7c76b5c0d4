WITH offsets AS (
    SELECT
        topic,
        partition_no,
        offset_no,
        if(reason IS NULL, event_ts, NULL) AS event_ts,
        count(*) AS deliveries
    FROM ${judged_topic_records}
    GROUP BY ALL
),
compared AS (
    SELECT
        *,
        coalesce(offset_no - lag(offset_no) OVER earlier - 1, 0) AS gap,
        event_ts < max(event_ts) OVER earlier AS is_late
    FROM offsets
    WINDOW earlier AS (PARTITION BY topic, partition_no ORDER BY offset_no)
)
SELECT
    topic,
    partition_no,
    sum(deliveries)::BIGINT AS deliveries,
    count(*) AS distinct_records,
    min(offset_no) AS first_offset,
    max(offset_no) AS last_offset,
    count(*) FILTER (gap > 0) AS gaps,
    sum(gap)::BIGINT AS missing_offsets,
    max(gap) AS largest_gap,
    count(*) FILTER (is_late) AS late_events
FROM compared
GROUP BY topic, partition_no
