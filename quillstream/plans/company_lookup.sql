SELECT author_id, (CASE author_id WHEN '115852' THEN 'Amazon' WHEN '115854' THEN 'Apple' WHEN '17919972' THEN 'Uber' WHEN '115873' THEN 'Microsoft' ELSE 'Other' END) AS company FROM (SELECT DISTINCT author_id FROM post_export)
