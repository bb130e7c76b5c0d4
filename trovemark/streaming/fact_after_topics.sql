WITH new_events AS ${loaded_topic_events} SELECT * FROM ${fact_with_new_events}
