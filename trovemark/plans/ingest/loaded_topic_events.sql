SELECT target, topic, partition_no, offset_no, fields.*
FROM ${judged_topic_records}
WHERE reason IS NULL
