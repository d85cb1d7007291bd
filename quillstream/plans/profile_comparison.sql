SELECT keyword_priority, like_priority, length_priority, lookup_company, modulo_company, count(*) AS records FROM (SELECT (CASE WHEN text IS NULL THEN NULL WHEN (contains(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'broken') OR contains(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'bad') OR contains(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'error') OR contains(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'issue') OR contains(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'bug') OR contains(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'crash') OR contains(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'terrible')) THEN 'HIGH' WHEN (contains(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'help') OR contains(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'please') OR contains(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'question') OR contains(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'support')) THEN 'MEDIUM' ELSE 'NORMAL' END) AS keyword_priority, (CASE WHEN text IS NULL THEN 'NORMAL' WHEN (contains(text, 'broken') OR contains(text, 'bad') OR contains(text, 'error') OR contains(text, 'issue')) THEN 'HIGH' WHEN (contains(text, 'help') OR contains(text, 'please')) THEN 'MEDIUM' ELSE 'NORMAL' END) AS like_priority, (CASE WHEN length(text) > 200 THEN 'HIGH' WHEN length(text) > 100 THEN 'MEDIUM' ELSE 'LOW' END) AS length_priority, (CASE author_id WHEN '115852' THEN 'Amazon' WHEN '115854' THEN 'Apple' WHEN '17919972' THEN 'Uber' WHEN '115873' THEN 'Microsoft' ELSE 'Other' END) AS lookup_company, (CASE WHEN TRY_CAST(regexp_extract(author_id, '^\s*(-?[0-9]+)\s*$', 1) AS BIGINT) IS NULL THEN NULL WHEN TRY_CAST(regexp_extract(author_id, '^\s*(-?[0-9]+)\s*$', 1) AS BIGINT) % 4 = 0 THEN 'Apple' WHEN TRY_CAST(regexp_extract(author_id, '^\s*(-?[0-9]+)\s*$', 1) AS BIGINT) % 4 = 1 THEN 'Google' WHEN TRY_CAST(regexp_extract(author_id, '^\s*(-?[0-9]+)\s*$', 1) AS BIGINT) % 4 = 2 THEN 'Microsoft' ELSE 'Amazon' END) AS modulo_company FROM post_export WHERE text IS NOT NULL) GROUP BY ALL
