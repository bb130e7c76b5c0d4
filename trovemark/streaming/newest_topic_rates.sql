WITH exchange_rates AS (
    SELECT *, event_ts AS "timestamp" FROM ${loaded_topic_events} WHERE target = 'exchange_rates'
)
SELECT * FROM ${newest_rates}
