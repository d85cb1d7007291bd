SELECT created_at, (CASE WHEN regexp_full_match(created_at, '([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:\.([0-9]{3}|[0-9]{6}))?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN TRY_CAST(nullif(regexp_extract(created_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:\.([0-9]{3}|[0-9]{6}))?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 1), '') || ' ' || coalesce(nullif(regexp_extract(created_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:\.([0-9]{3}|[0-9]{6}))?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 2), ''), '00:00') || ':' || coalesce(nullif(regexp_extract(created_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:\.([0-9]{3}|[0-9]{6}))?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 3), ''), '00') || coalesce('.' || nullif(regexp_extract(created_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:\.([0-9]{3}|[0-9]{6}))?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 4), ''), '') || CASE WHEN coalesce(nullif(regexp_extract(created_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:\.([0-9]{3}|[0-9]{6}))?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 5), ''), 'Z') = 'Z' THEN '+00:00' ELSE nullif(regexp_extract(created_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:\.([0-9]{3}|[0-9]{6}))?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 5), '') END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END) AS instant FROM (SELECT DISTINCT created_at FROM (SELECT record_id, json_extract_string(payload, '$.created_at') AS created_at FROM enriched_records WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT') WHERE created_at IS NOT NULL)
