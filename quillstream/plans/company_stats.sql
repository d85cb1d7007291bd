SELECT company, count(*) AS total_tweets, avg(text_length) AS avg_length, count(*) FILTER (WHERE priority = 'HIGH') AS high_priority_count FROM stored_messages GROUP BY company
