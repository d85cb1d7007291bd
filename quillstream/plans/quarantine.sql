SELECT author_id, created_at, text, source_file, line_no, CASE WHEN author_id IS NULL OR length(author_id) = 0 THEN 'author_missing' WHEN (CASE WHEN regexp_full_match(created_at, '(?i:mon|tue|wed|thu|fri|sat|sun) (?i:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}') THEN try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC' WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?|T[0-9]{2}:[0-9]{2}:[0-9]{2})') THEN TRY_CAST(replace(created_at, 'T', ' ') AS TIMESTAMP) END) IS NULL THEN 'bad_time' WHEN text IS NULL OR regexp_full_match(text, '[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN 'text_empty' WHEN length(text) > 280 THEN 'text_too_long' END AS reject_reason FROM post_export
