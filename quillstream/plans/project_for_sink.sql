SELECT author_id, (created_at AT TIME ZONE 'UTC') AS created_at, text AS tweet_text, text_length, company, priority, (processed_at AT TIME ZONE 'UTC') AS processed_at FROM stored_messages
