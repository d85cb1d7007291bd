SELECT 'topic_records' AS table_name, count(*) AS records, count(*) FILTER (WHERE payload IS NULL) AS null_payloads, count(DISTINCT payload) AS distinct_payloads, count(*) - count(*) FILTER (WHERE payload IS NULL) - count(DISTINCT payload) AS repeated FROM topic_records UNION ALL SELECT 'enriched_records' AS table_name, count(*) AS records, count(*) FILTER (WHERE payload IS NULL) AS null_payloads, count(DISTINCT payload) AS distinct_payloads, count(*) - count(*) FILTER (WHERE payload IS NULL) - count(DISTINCT payload) AS repeated FROM enriched_records
