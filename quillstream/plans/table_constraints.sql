SELECT record_id, CASE WHEN author_id IS NULL THEN 'author_id_null' WHEN (CASE WHEN regexp_full_match(created_at, '([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:\.([0-9]{3}|[0-9]{6}))?)?)(Z|[+-][0-9]{2}:[0-9]{2})?') THEN TRY_CAST(nullif(regexp_extract(created_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:\.([0-9]{3}|[0-9]{6}))?)?)(Z|[+-][0-9]{2}:[0-9]{2})?$', 1), '') || ' ' || coalesce(nullif(regexp_extract(created_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:\.([0-9]{3}|[0-9]{6}))?)?)(Z|[+-][0-9]{2}:[0-9]{2})?$', 2), ''), '00:00') || ':' || coalesce(nullif(regexp_extract(created_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:\.([0-9]{3}|[0-9]{6}))?)?)(Z|[+-][0-9]{2}:[0-9]{2})?$', 3), ''), '00') || coalesce('.' || nullif(regexp_extract(created_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:\.([0-9]{3}|[0-9]{6}))?)?)(Z|[+-][0-9]{2}:[0-9]{2})?$', 4), ''), '') || CASE WHEN coalesce(nullif(regexp_extract(created_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:\.([0-9]{3}|[0-9]{6}))?)?)(Z|[+-][0-9]{2}:[0-9]{2})?$', 5), ''), 'Z') = 'Z' THEN '+00:00' ELSE nullif(regexp_extract(created_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:\.([0-9]{3}|[0-9]{6}))?)?)(Z|[+-][0-9]{2}:[0-9]{2})?$', 5), '') END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END) IS NULL THEN 'created_at_null' WHEN text IS NULL THEN 'text_null' WHEN length(author_id) > 100 THEN 'author_id_too_long' WHEN length(company) > 50 THEN 'company_too_long' WHEN length(priority) > 20 THEN 'priority_too_long' END AS violation FROM (SELECT record_id, json_extract_string(payload, '$.author_id') AS author_id, json_extract_string(payload, '$.created_at') AS created_at, json_extract_string(payload, '$.text') AS text, json_extract_string(payload, '$.company') AS company, json_extract_string(payload, '$.priority') AS priority FROM enriched_records WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT')
