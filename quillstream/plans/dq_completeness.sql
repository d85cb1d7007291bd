SELECT 'completeness' AS check_name, 'author_id' AS column_name, CAST((count(*) FILTER (WHERE author_id IS NULL)) AS DOUBLE) AS observed, CAST(0 AS DOUBLE) AS threshold, coalesce((count(*) FILTER (WHERE author_id IS NULL)) = 0, false) AS passed FROM post_export UNION ALL SELECT 'completeness' AS check_name, 'created_at' AS column_name, CAST((count(*) FILTER (WHERE created_at IS NULL)) AS DOUBLE) AS observed, CAST(0 AS DOUBLE) AS threshold, coalesce((count(*) FILTER (WHERE created_at IS NULL)) = 0, false) AS passed FROM post_export UNION ALL SELECT 'completeness' AS check_name, 'text' AS column_name, CAST((count(*) FILTER (WHERE text IS NULL)) AS DOUBLE) AS observed, CAST(0 AS DOUBLE) AS threshold, coalesce((count(*) FILTER (WHERE text IS NULL)) = 0, false) AS passed FROM post_export
