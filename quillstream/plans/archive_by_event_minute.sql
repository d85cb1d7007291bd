SELECT strftime((CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(created_at AS TIMESTAMP) END), '%d_%m_%Y_%H_%M') AS file_partition, author_id, created_at, text AS tweet_text, (CASE author_id WHEN '115852' THEN 'Amazon' WHEN '115854' THEN 'Apple' WHEN '17919972' THEN 'Uber' WHEN '115873' THEN 'Microsoft' ELSE 'Other' END) AS company, (CASE WHEN text IS NULL THEN 'NORMAL' WHEN (contains(text, 'broken') OR contains(text, 'bad') OR contains(text, 'error') OR contains(text, 'issue')) THEN 'HIGH' WHEN (contains(text, 'help') OR contains(text, 'please')) THEN 'MEDIUM' ELSE 'NORMAL' END) AS priority FROM (SELECT record_id, json_extract_string(payload, '$.author_id') AS author_id, json_extract_string(payload, '$.created_at') AS created_at, json_extract_string(payload, '$.text') AS text FROM topic_records WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT')
