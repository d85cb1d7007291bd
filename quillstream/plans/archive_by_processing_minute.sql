SELECT strftime((processed_at AT TIME ZONE 'UTC'), '%d_%m_%Y_%H_%M') AS minute_key, author_id, (strftime((created_at AT TIME ZONE 'UTC'), '%Y-%m-%dT%H:%M:%S') || CASE WHEN microsecond((created_at AT TIME ZONE 'UTC')) % 1000000 <> 0 THEN '.' || lpad(CAST(microsecond((created_at AT TIME ZONE 'UTC')) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || '+00:00') AS created_at, text, CAST(length(text) AS VARCHAR) AS text_length, coalesce(company, '') AS company, coalesce(priority, '') AS priority, (strftime((processed_at AT TIME ZONE 'UTC'), '%Y-%m-%dT%H:%M:%S') || CASE WHEN microsecond((processed_at AT TIME ZONE 'UTC')) % 1000000 <> 0 THEN '.' || lpad(CAST(microsecond((processed_at AT TIME ZONE 'UTC')) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || '+00:00') AS processed_at FROM stored_messages
