SELECT record_id, missing IS NULL AS passed, missing AS missing_field FROM (SELECT record_id, CASE WHEN (json_type(payload, '$.author_id') IS NULL OR json_type(payload, '$.author_id') = 'NULL' OR (json_type(payload, '$.author_id') = 'VARCHAR' AND json_extract_string(payload, '$.author_id') = '') OR (json_type(payload, '$.author_id') = 'BOOLEAN' AND json_extract_string(payload, '$.author_id') = 'false') OR (json_type(payload, '$.author_id') IN ('UBIGINT','BIGINT','DOUBLE') AND TRY_CAST(json_extract_string(payload, '$.author_id') AS DOUBLE) = 0) OR (json_type(payload, '$.author_id') = 'ARRAY' AND json_array_length(payload, '$.author_id') = 0) OR (json_type(payload, '$.author_id') = 'OBJECT' AND json_extract_string(payload, '$.author_id') = '{}')) THEN 'author_id' WHEN (json_type(payload, '$.created_at') IS NULL OR json_type(payload, '$.created_at') = 'NULL' OR (json_type(payload, '$.created_at') = 'VARCHAR' AND json_extract_string(payload, '$.created_at') = '') OR (json_type(payload, '$.created_at') = 'BOOLEAN' AND json_extract_string(payload, '$.created_at') = 'false') OR (json_type(payload, '$.created_at') IN ('UBIGINT','BIGINT','DOUBLE') AND TRY_CAST(json_extract_string(payload, '$.created_at') AS DOUBLE) = 0) OR (json_type(payload, '$.created_at') = 'ARRAY' AND json_array_length(payload, '$.created_at') = 0) OR (json_type(payload, '$.created_at') = 'OBJECT' AND json_extract_string(payload, '$.created_at') = '{}')) THEN 'created_at' WHEN (json_type(payload, '$.text') IS NULL OR json_type(payload, '$.text') = 'NULL' OR (json_type(payload, '$.text') = 'VARCHAR' AND json_extract_string(payload, '$.text') = '') OR (json_type(payload, '$.text') = 'BOOLEAN' AND json_extract_string(payload, '$.text') = 'false') OR (json_type(payload, '$.text') IN ('UBIGINT','BIGINT','DOUBLE') AND TRY_CAST(json_extract_string(payload, '$.text') AS DOUBLE) = 0) OR (json_type(payload, '$.text') = 'ARRAY' AND json_array_length(payload, '$.text') = 0) OR (json_type(payload, '$.text') = 'OBJECT' AND json_extract_string(payload, '$.text') = '{}')) THEN 'text' END AS missing FROM enriched_records WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT')
