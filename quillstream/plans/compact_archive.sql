SELECT CAST(processed_at AT TIME ZONE 'UTC' AS DATE) AS day,
  count(DISTINCT date_trunc('minute', processed_at)) + max(CAST(processed_at IS NULL AS INT)) AS minutes,
  count(*) AS messages, CAST(ceil(count(*) / 1000000) AS BIGINT) AS files
FROM stored_messages GROUP BY 1
