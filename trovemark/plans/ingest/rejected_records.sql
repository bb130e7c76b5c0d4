SELECT DISTINCT topic, partition_no, offset_no, reason, field_name, payload
FROM ${judged_topic_records}
WHERE reason IS NOT NULL
