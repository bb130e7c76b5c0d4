WITH assets_history AS (
    SELECT *, event_ts AS last_updated FROM ${loaded_topic_events} WHERE target = 'assets_history'
)
SELECT * FROM ${asset_dimension}
