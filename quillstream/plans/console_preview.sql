SELECT author_id, created_at, text FROM (SELECT record_id, json_extract_string(payload, '$.author_id') AS author_id, json_extract_string(payload, '$.created_at') AS created_at, json_extract_string(payload, '$.text') AS text FROM topic_records WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT')
