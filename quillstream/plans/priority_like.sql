SELECT text, (CASE WHEN text IS NULL THEN 'NORMAL' WHEN (contains(text, 'broken') OR contains(text, 'bad') OR contains(text, 'error') OR contains(text, 'issue')) THEN 'HIGH' WHEN (contains(text, 'help') OR contains(text, 'please')) THEN 'MEDIUM' ELSE 'NORMAL' END) AS priority FROM post_export
