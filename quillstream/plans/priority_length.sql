SELECT text, (CASE WHEN length(text) > 200 THEN 'HIGH' WHEN length(text) > 100 THEN 'MEDIUM' ELSE 'LOW' END) AS priority FROM post_export
