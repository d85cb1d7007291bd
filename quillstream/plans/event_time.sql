SELECT record_id, created_at, (CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(created_at AS TIMESTAMP) END) AS event_time FROM (SELECT record_id, json_extract_string(payload, '$.created_at') AS created_at FROM topic_records WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT')
