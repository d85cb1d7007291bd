SELECT record_id, company, priority, (company IS NULL OR company IN ('Amazon','Apple','Uber','Microsoft','Other')) AND (priority IS NULL OR priority IN ('HIGH','MEDIUM','NORMAL')) AS valid FROM (SELECT record_id, nullif(company, '') AS company, nullif(priority, '') AS priority FROM (SELECT record_id, json_extract_string(payload, '$.company') AS company, json_extract_string(payload, '$.priority') AS priority FROM enriched_records WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'))
