SELECT author_id, instant AS created_at, text, (CASE author_id WHEN '115852' THEN 'Amazon' WHEN '115854' THEN 'Apple' WHEN '17919972' THEN 'Uber' WHEN '115873' THEN 'Microsoft' ELSE 'Other' END) AS company, CAST(NULL AS VARCHAR) AS priority FROM (SELECT *, (CASE WHEN regexp_full_match(created_at, '(?i:mon|tue|wed|thu|fri|sat|sun) (?i:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}') THEN try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC' WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?|T[0-9]{2}:[0-9]{2}:[0-9]{2})') THEN TRY_CAST(replace(created_at, 'T', ' ') AS TIMESTAMP) END) AS instant FROM post_export WHERE author_id IS NOT NULL AND length(author_id) > 0 AND (CASE WHEN regexp_full_match(created_at, '(?i:mon|tue|wed|thu|fri|sat|sun) (?i:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}') THEN try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC' WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?|T[0-9]{2}:[0-9]{2}:[0-9]{2})') THEN TRY_CAST(replace(created_at, 'T', ' ') AS TIMESTAMP) END) IS NOT NULL AND text IS NOT NULL AND NOT regexp_full_match(text, '[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND length(text) <= 280)
