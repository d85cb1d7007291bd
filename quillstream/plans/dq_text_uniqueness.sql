SELECT 'text_uniqueness' AS check_name, 'text' AS column_name, CAST((CAST(count(DISTINCT text) AS DOUBLE) / nullif(count(*), 0)) AS DOUBLE) AS observed, CAST(0.5 AS DOUBLE) AS threshold, coalesce((CAST(count(DISTINCT text) AS DOUBLE) / nullif(count(*), 0)) > 0.5, false) AS passed FROM post_export
