SELECT DISTINCT ON (topic, partition_no, offset_no) * FROM topic_records
