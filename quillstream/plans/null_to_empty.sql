SELECT id, coalesce(company, '') AS company, coalesce(priority, '') AS priority, coalesce(CAST(text_length AS VARCHAR), '') AS text_length FROM stored_messages
