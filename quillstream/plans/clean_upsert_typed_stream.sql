SELECT tweet_id, r.text, r.author_id, r.created_at FROM (SELECT tweet_id, arg_max({'text': text, 'author_id': author_id, 'created_at': created_at}, (broker_time, feed_partition, partition_offset)) AS r FROM (SELECT tweet_id, text, author_id, (CASE WHEN regexp_full_match(created_at, '([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,9})?') THEN TRY_CAST(regexp_extract(created_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,9})?$', 1) || substr(regexp_extract(created_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,9})?$', 2), 1, 4) AS TIMESTAMP) END) AS created_at, broker_time, feed_partition, partition_offset FROM (SELECT broker_time, feed_partition, partition_offset, json_extract_string(payload, '$.tweet_id') AS tweet_id, json_extract_string(payload, '$.text') AS text, json_extract_string(payload, '$.author_id') AS author_id, json_extract_string(payload, '$.created_at') AS created_at FROM topic_records WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT') WHERE tweet_id IS NOT NULL AND author_id IS NOT NULL AND text IS NOT NULL) GROUP BY tweet_id) UNION ALL SELECT tweet_id, text, author_id, (created_at AT TIME ZONE 'UTC') FROM posts_by_id WHERE tweet_id NOT IN (SELECT tweet_id FROM (SELECT tweet_id, text, author_id, (CASE WHEN regexp_full_match(created_at, '([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,9})?') THEN TRY_CAST(regexp_extract(created_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,9})?$', 1) || substr(regexp_extract(created_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,9})?$', 2), 1, 4) AS TIMESTAMP) END) AS created_at, broker_time, feed_partition, partition_offset FROM (SELECT broker_time, feed_partition, partition_offset, json_extract_string(payload, '$.tweet_id') AS tweet_id, json_extract_string(payload, '$.text') AS text, json_extract_string(payload, '$.author_id') AS author_id, json_extract_string(payload, '$.created_at') AS created_at FROM topic_records WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT') WHERE tweet_id IS NOT NULL AND author_id IS NOT NULL AND text IS NOT NULL))
