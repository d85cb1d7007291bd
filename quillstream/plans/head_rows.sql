SELECT row_number() OVER (ORDER BY source_file, line_no) AS position, author_id, created_at, text, source_file, line_no FROM post_export ORDER BY position LIMIT 1000
