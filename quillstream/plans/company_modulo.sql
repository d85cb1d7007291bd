SELECT author_id, (CASE WHEN TRY_CAST(regexp_extract(author_id, '^\s*(-?[0-9]+)\s*$', 1) AS BIGINT) IS NULL THEN NULL WHEN TRY_CAST(regexp_extract(author_id, '^\s*(-?[0-9]+)\s*$', 1) AS BIGINT) % 4 = 0 THEN 'Apple' WHEN TRY_CAST(regexp_extract(author_id, '^\s*(-?[0-9]+)\s*$', 1) AS BIGINT) % 4 = 1 THEN 'Google' WHEN TRY_CAST(regexp_extract(author_id, '^\s*(-?[0-9]+)\s*$', 1) AS BIGINT) % 4 = 2 THEN 'Microsoft' ELSE 'Amazon' END) AS company FROM (SELECT DISTINCT author_id FROM post_export)
