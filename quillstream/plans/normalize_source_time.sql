SELECT created_at, (CASE WHEN regexp_full_match(created_at, '(?i:mon|tue|wed|thu|fri|sat|sun) (?i:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}') THEN try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC' WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?|T[0-9]{2}:[0-9]{2}:[0-9]{2})') THEN TRY_CAST(replace(created_at, 'T', ' ') AS TIMESTAMP) END) AS instant FROM (SELECT DISTINCT created_at FROM post_export WHERE created_at IS NOT NULL)
