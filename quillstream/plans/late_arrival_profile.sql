SELECT bucket, count(*) AS records, max(lateness) AS max_lateness_seconds FROM (SELECT CASE WHEN et IS NULL THEN 'unparsed' WHEN lateness < 0 THEN 'ahead' WHEN lateness <= 5 THEN 'on_time' ELSE 'late' END AS bucket, lateness FROM (SELECT et, (epoch_us((broker_time AT TIME ZONE 'UTC')) - epoch_us(et)) / 1000000.0 AS lateness FROM (SELECT broker_time, coalesce((CASE WHEN regexp_full_match(created_at, '(?i:mon|tue|wed|thu|fri|sat|sun) (?i:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}') THEN try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC' WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?|T[0-9]{2}:[0-9]{2}:[0-9]{2})') THEN TRY_CAST(replace(created_at, 'T', ' ') AS TIMESTAMP) END), (CASE WHEN regexp_full_match(created_at, '([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:\.([0-9]{3}|[0-9]{6}))?)?)(Z|[+-][0-9]{2}:[0-9]{2})?') THEN TRY_CAST(nullif(regexp_extract(created_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:\.([0-9]{3}|[0-9]{6}))?)?)(Z|[+-][0-9]{2}:[0-9]{2})?$', 1), '') || ' ' || coalesce(nullif(regexp_extract(created_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:\.([0-9]{3}|[0-9]{6}))?)?)(Z|[+-][0-9]{2}:[0-9]{2})?$', 2), ''), '00:00') || ':' || coalesce(nullif(regexp_extract(created_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:\.([0-9]{3}|[0-9]{6}))?)?)(Z|[+-][0-9]{2}:[0-9]{2})?$', 3), ''), '00') || coalesce('.' || nullif(regexp_extract(created_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:\.([0-9]{3}|[0-9]{6}))?)?)(Z|[+-][0-9]{2}:[0-9]{2})?$', 4), ''), '') || CASE WHEN coalesce(nullif(regexp_extract(created_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:\.([0-9]{3}|[0-9]{6}))?)?)(Z|[+-][0-9]{2}:[0-9]{2})?$', 5), ''), 'Z') = 'Z' THEN '+00:00' ELSE nullif(regexp_extract(created_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:\.([0-9]{3}|[0-9]{6}))?)?)(Z|[+-][0-9]{2}:[0-9]{2})?$', 5), '') END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END)) AS et FROM (SELECT broker_time, json_extract_string(payload, '$.created_at') AS created_at FROM topic_records WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT')))) GROUP BY bucket
