SELECT company, date_trunc('hour', created_at AT TIME ZONE 'UTC') AS hour, count(*) AS messages, count(*) FILTER (WHERE priority = 'HIGH') AS high_priority_count FROM stored_messages GROUP BY ALL
