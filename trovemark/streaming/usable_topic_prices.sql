WITH prices_history AS (
    SELECT DISTINCT *, event_ts AS "timestamp"
    FROM ${loaded_topic_events}
    WHERE target = 'prices_history'
)
SELECT * FROM ${usable_prices}
