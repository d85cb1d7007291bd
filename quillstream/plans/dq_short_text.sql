SELECT 'short_text' AS check_name, 'text' AS column_name, CAST((count(*) FILTER (WHERE text IS NOT NULL AND length(text) < 2)) AS DOUBLE) AS observed, CAST(0 AS DOUBLE) AS threshold, coalesce((count(*) FILTER (WHERE text IS NOT NULL AND length(text) < 2)) = 0, false) AS passed FROM post_export
