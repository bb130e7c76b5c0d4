WITH records AS (FROM topic_records) SELECT * FROM ${judged_records}
