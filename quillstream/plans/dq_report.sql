SELECT 'completeness' AS check_name, 'author_id' AS column_name, CAST((count(*) FILTER (WHERE author_id IS NULL)) AS DOUBLE) AS observed, CAST(0 AS DOUBLE) AS threshold, coalesce((count(*) FILTER (WHERE author_id IS NULL)) = 0, false) AS passed FROM post_export UNION ALL SELECT 'completeness' AS check_name, 'created_at' AS column_name, CAST((count(*) FILTER (WHERE created_at IS NULL)) AS DOUBLE) AS observed, CAST(0 AS DOUBLE) AS threshold, coalesce((count(*) FILTER (WHERE created_at IS NULL)) = 0, false) AS passed FROM post_export UNION ALL SELECT 'completeness' AS check_name, 'text' AS column_name, CAST((count(*) FILTER (WHERE text IS NULL)) AS DOUBLE) AS observed, CAST(0 AS DOUBLE) AS threshold, coalesce((count(*) FILTER (WHERE text IS NULL)) = 0, false) AS passed FROM post_export UNION ALL SELECT 'blank_author' AS check_name, 'author_id' AS column_name, CAST((count(*) FILTER (WHERE author_id IS NOT NULL AND regexp_full_match(author_id, '[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))) AS DOUBLE) AS observed, CAST(0 AS DOUBLE) AS threshold, coalesce((count(*) FILTER (WHERE author_id IS NOT NULL AND regexp_full_match(author_id, '[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))) = 0, false) AS passed FROM post_export UNION ALL SELECT 'text_uniqueness' AS check_name, 'text' AS column_name, CAST((CAST(count(DISTINCT text) AS DOUBLE) / nullif(count(*), 0)) AS DOUBLE) AS observed, CAST(0.5 AS DOUBLE) AS threshold, coalesce((CAST(count(DISTINCT text) AS DOUBLE) / nullif(count(*), 0)) > 0.5, false) AS passed FROM post_export UNION ALL SELECT 'short_text' AS check_name, 'text' AS column_name, CAST((count(*) FILTER (WHERE text IS NOT NULL AND length(text) < 2)) AS DOUBLE) AS observed, CAST(0 AS DOUBLE) AS threshold, coalesce((count(*) FILTER (WHERE text IS NOT NULL AND length(text) < 2)) = 0, false) AS passed FROM post_export
