SELECT record_id, tweet_id, author_id, text FROM (SELECT record_id, json_extract_string(payload, '$.tweet_id') AS tweet_id, json_extract_string(payload, '$.author_id') AS author_id, json_extract_string(payload, '$.text') AS text FROM topic_records WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT') WHERE tweet_id IS NOT NULL AND author_id IS NOT NULL AND text IS NOT NULL
