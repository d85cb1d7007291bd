SELECT CAST(row_number() OVER (ORDER BY broker_time DESC, feed_partition DESC, partition_offset DESC) AS INTEGER) AS rank, record_id, author_id, created_at, text, company, priority FROM (SELECT record_id, broker_time, feed_partition, partition_offset, json_extract_string(payload, '$.author_id') AS author_id, json_extract_string(payload, '$.created_at') AS created_at, json_extract_string(payload, '$.text') AS text, json_extract_string(payload, '$.company') AS company, json_extract_string(payload, '$.priority') AS priority FROM enriched_records WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT') ORDER BY rank LIMIT 15
