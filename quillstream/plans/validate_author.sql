SELECT record_id, json_extract_string(payload, '$.author_id') AS author_id, coalesce(json_type(payload, '$.author_id') = 'VARCHAR' AND length(json_extract_string(payload, '$.author_id')) > 0, false) AS valid FROM enriched_records WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
