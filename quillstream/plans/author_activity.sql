SELECT author_id, count(*) AS messages, min(created_at) AT TIME ZONE 'UTC' AS first_at, max(created_at) AT TIME ZONE 'UTC' AS last_at, count(*) FILTER (WHERE priority = 'HIGH') AS high_priority_count FROM stored_messages GROUP BY author_id
