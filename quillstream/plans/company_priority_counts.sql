SELECT company, priority, count(*) AS messages, avg(text_length) AS avg_length FROM stored_messages GROUP BY company, priority
