SELECT author_id, created_at, text, CAST((row_number() OVER (ORDER BY source_file, line_no) - 1) // 1000 AS BIGINT) AS batch_id FROM post_export
