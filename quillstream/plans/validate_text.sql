SELECT text, CASE WHEN text IS NULL OR regexp_full_match(text, '[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN 'empty' WHEN length(text) > 280 THEN 'too_long' END AS reason FROM post_export
