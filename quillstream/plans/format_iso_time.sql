SELECT id, (strftime((created_at AT TIME ZONE 'UTC'), '%Y-%m-%dT%H:%M:%S') || CASE WHEN microsecond((created_at AT TIME ZONE 'UTC')) % 1000000 <> 0 THEN '.' || lpad(CAST(microsecond((created_at AT TIME ZONE 'UTC')) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || '+00:00') AS created_at_text, (strftime((processed_at AT TIME ZONE 'UTC'), '%Y-%m-%dT%H:%M:%S') || CASE WHEN microsecond((processed_at AT TIME ZONE 'UTC')) % 1000000 <> 0 THEN '.' || lpad(CAST(microsecond((processed_at AT TIME ZONE 'UTC')) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || '+00:00') AS processed_at_text FROM stored_messages
