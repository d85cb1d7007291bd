SELECT text, CAST(length(text) AS INTEGER) AS text_length FROM post_export
