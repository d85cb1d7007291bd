SELECT 'post_export' AS table_name, count(*) AS row_count FROM post_export UNION ALL SELECT 'topic_records' AS table_name, count(*) AS row_count FROM topic_records UNION ALL SELECT 'enriched_records' AS table_name, count(*) AS row_count FROM enriched_records UNION ALL SELECT 'stored_messages' AS table_name, count(*) AS row_count FROM stored_messages UNION ALL SELECT 'posts_by_id' AS table_name, count(*) AS row_count FROM posts_by_id
