SELECT 'table' AS sink, count(*) AS rows FROM (SELECT DISTINCT author_id, created_at FROM (SELECT record_id, json_extract_string(payload, '$.author_id') AS author_id, json_extract_string(payload, '$.created_at') AS created_at, json_extract_string(payload, '$.text') AS text FROM topic_records WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT') WHERE author_id IS NOT NULL AND created_at IS NOT NULL) UNION ALL SELECT 'archive', count(*) FROM (SELECT record_id, json_extract_string(payload, '$.author_id') AS author_id, json_extract_string(payload, '$.created_at') AS created_at, json_extract_string(payload, '$.text') AS text FROM topic_records WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT') UNION ALL SELECT 'topic', count(*) FROM (SELECT record_id, json_extract_string(payload, '$.author_id') AS author_id, json_extract_string(payload, '$.created_at') AS created_at, json_extract_string(payload, '$.text') AS text FROM topic_records WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT')
